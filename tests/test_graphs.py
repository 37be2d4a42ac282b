"""Test connected components and near-duplicate edges against brute-force implementations."""

import random
from itertools import combinations, pairwise

import pytest

from medalake.operators.components import connected_components
from medalake.operators.similarity import build_one_edit_edges
from tests.compare import assert_same_rows

NODES = range(-20, 180)
SHUFFLED_NODES = random.Random(3).sample(NODES, len(NODES))


def _connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def _is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(left != right for left, right in zip(a, b)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="no edges"),
        pytest.param(list(pairwise(NODES)), id="one long chain"),
        pytest.param(
            [(90, node) for node in NODES[::2]] * 2, id="star with a loop and repeats"
        ),
        pytest.param(list(zip(SHUFFLED_NODES[:120], NODES)), id="scattered"),
    ],
)
def test_connected_components_match_reference(spark, edges):
    nodes_df = spark.range(NODES.start, NODES.stop)
    components_df = connected_components(
        nodes_df, "id", spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_same_rows(components_df, _connected_components(NODES, edges))


def test_one_edit_edges_yield_same_components_as_brute_force(spark, any_size):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé🏅", k=rng.randint(1, 7))) for _ in range(250)]
    rows = [(node, rng.choice("xxxy"), text) for node, text in enumerate(texts)]
    for block, edit_position in enumerate([0, 62, 63, 64, 65, 127, 128]):
        long_text = "".join(rng.choices("abcdefgh", k=128))
        head, tail = long_text[:edit_position], long_text[edit_position:]
        variants = [
            head + suffix
            for suffix in (tail, "+" + tail, "*" + tail[1:], tail[1:], "###" + tail)
        ]
        rows += [
            (1000 + 10 * block + node, str(block), text)
            for node, text in enumerate(variants)
        ]
    expected_edges = [
        (a, b)
        for (a, block, text), (b, other_block, other_text) in combinations(rows, 2)
        if block == other_block and _is_one_edit_apart(text, other_text)
    ]
    df = spark.createDataFrame(rows, "node bigint, block string, text string")
    edges = build_one_edit_edges(df, ["block"], "text", "node").distinct().collect()
    nodes = [row[0] for row in rows]
    assert _connected_components(nodes, edges) == _connected_components(
        nodes, expected_edges
    )
