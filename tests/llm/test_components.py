"""Made-up graphs."""
import random

from servicelens.llm.components import components


def smallest_reachable(edges):
    """Smallest node that each node reaches, by passing values along until nothing changes."""
    lowest = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_components_match_brute_force(spark):
    rng = random.Random(8)
    path = [(i, i + 1) for i in range(100, 140)]
    rng.shuffle(path)
    star = [(-5, i) for i in range(200, 240)] + [(i, 900) for i in range(300, 340)]
    loose = [(rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(140)]
    edges = path + star + [e for e in loose if e[0] != e[1]]
    repeated = edges + [(b, a) for a, b in edges[:50]] + [(7, 7)]
    got = components(spark.createDataFrame(repeated, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == smallest_reachable(edges)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
