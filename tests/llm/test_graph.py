"""Components of link tables, compared with a plain search."""

import random

from clickcast.llm.graph import components


def expected(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_chains_stars_and_loops_over_many_partitions(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1400)]
    star = [(5000, i) for i in range(5001, 5200)]
    sparse = [(draw.randrange(10_000, 11_000), draw.randrange(10_000, 11_000)) for _ in range(450)]
    links = [*chain, *star, *sparse, (7, 7), (-3, 9), (9, -3), (9, -3)]
    draw.shuffle(links)
    table = spark.createDataFrame(links, "x long, y long").repartition(23)
    found = {row.node: row.component for row in components(table).collect()}
    assert found == expected(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "x long, y long")).collect() == []
