"""The corpus pipeline over the sample tables."""

import re

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    assert len(corpus_pipeline.STAGES) == 5
    out = corpus_pipeline.run(spark, odd_tables)
    packed = {d for row in out.select("doc_ids").collect() for d in row.doc_ids}
    assert before * 0.5 < len(packed) < before
    pieces = [p for row in out.select("pieces").collect() for p in row.pieces]
    assert sum(p.n_tokens for p in pieces) == sum(len(re.findall(r"[^ \t-\r]+", p.text)) for p in pieces) > 0
    labels = spark.read.parquet(f"{odd_tables}/labels.parquet")
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    # Some 300 labelled texts are few to learn from; most toxic ones are found all the same.
    assert len(packed & toxic) < 0.25 * len(toxic)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd_tables).columns == columns
