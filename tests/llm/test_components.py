"""Connected components of graphs of every shape."""

import random

from quayside.llm.components import components


def _plain(edges):
    label = {x: x for edge in edges for x in edge if edge[0] != edge[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    hub = [(2999, i) for i in range(2900, 2999)]
    loose = [(rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)]
    edges = chain + hub + loose + [(7, 7), (9, 8), (8, 9), (9, 8), (-4, 5)]
    rng.shuffle(edges)
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == _plain(edges)


def test_finished_stars_take_few_jobs(spark):
    context = spark.sparkContext
    edges = spark.createDataFrame([(10 * i + k, 10 * i) for i in range(20) for k in range(1, 5)], "a long, b long")
    context.setJobGroup("stars", "components of stars")
    try:
        found = components(edges)
        jobs = context.statusTracker().getJobIdsForGroup("stars")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert found.count() == 100
    assert 0 < len(jobs) <= 6
