"""Each row of a table together with the row that follows it in order of an id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: An id and a text.
Row = tuple[int | None, str | None]
OUTPUT_ROWS = 500


def map_with_next(documents: DataFrame, function: Callable[[Row, Row], dict], schema: pa.Schema) -> DataFrame:
    """Apply ``function`` to each document and the next one in descending ``doc_id``.

    The last document is followed by the first. Equal ids follow in the order of their texts, and
    rows without an id come last. Ids are cut into ranges of about equal size. The first row of
    each range is also sent to the range before it, so every task reads its rows as one sorted
    stream and keeps only two of them at a time.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    documents = documents.select("doc_id", "text", key.alias("key"))
    session = documents.sparkSession
    ranges = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(documents.agg(F.percentile_approx("key", steps, 10 * ranges)).first()[0] or [0])

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series((len(bounds) - np.searchsorted(bounds, keys.to_numpy())).astype(np.int32))

    # One row for each range; the first range follows the last.
    firsts = documents.groupBy(range_of("key").alias("part")).agg(F.max("key").alias("key")).orderBy("part").collect()
    leads = session.createDataFrame([(row.key, firsts[i - 1].part) for i, row in enumerate(firsts)], "key bigint, part int")
    rows = documents.select("*", range_of("key").alias("part"), F.lit(False).alias("lead")).unionByName(
        documents.join(F.broadcast(leads), "key").withColumn("lead", F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, out = None, []
        for batch in batches:
            for doc_id, text, lead in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "lead"))):
                if held:
                    out.append(function(held, (doc_id, text)))
                held = None if lead else (doc_id, text)
                if len(out) == OUTPUT_ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out = []
        yield pa.RecordBatch.from_pylist(out, schema=schema)

    return rows.repartition("part").sortWithinPartitions("part", "lead", F.desc("key"), "text").select(
        "doc_id", "text", "lead").mapInArrow(run, from_arrow_schema(schema))
