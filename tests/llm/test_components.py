"""Connected components against a union-find over the same links."""

import numpy as np
import pytest

from riskloom.llm.components import connected_components


@pytest.mark.parametrize("seed", [0, 1])
def test_matches_union_find(spark, seed):
    rng = np.random.default_rng(seed)
    hub = [(700, int(n)) for n in rng.choice(2000, 300)]
    chain = [(3000 + i, 3001 + i) for i in range(40)]
    links = hub + chain + [tuple(map(int, pair)) for pair in rng.integers(-50, 2000, (500, 2))] + [(5, 5)]
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    want = {(node, find(node)) for node in parent if find(node) != node}
    got = connected_components(spark.createDataFrame(links + [(None, 1)], "node bigint, root bigint")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "node bigint, root bigint")).count() == 0
