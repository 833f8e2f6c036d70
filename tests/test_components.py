from __future__ import annotations

import random

from shopstar.operators.components import connected_components


def slowly(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_chains_stars_and_random_links(spark):
    draw = random.Random(2)
    chain = list(range(0, 200))
    draw.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(300, i) for i in range(301, 500)] + [(500, 500), (501, 502), (501, 502)]
    links += [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(180)]
    found = connected_components(spark.createDataFrame([*links, (None, None)], "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == slowly(links)
    assert len(found) == len(slowly(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
