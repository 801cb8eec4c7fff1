"""Test graph algorithms and the edit-distance join against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from tarnhouse.operators.graph import (
    build_ancestor_closure,
    connected_components,
    resolve_link_chains,
)
from tarnhouse.operators.similarity import LONG_TEXT, edit_distance_join
from tarnhouse.runtime import session_settings
from tests.brute_force import find_components, edit_distance
from tests.support import LARGE_DATA_CONF, to_multiset, create_df, measure_shuffle_bytes


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_connected_components_on_chain_star_and_random_graphs(spark, settings):
    rng = random.Random(4)
    chain = [(n, n + 1) for n in range(150)]
    star = [(1_000, 1_000 + n) for n in range(100)]
    edges = (
        chain + star + [(-rng.randint(1, 150), -rng.randint(1, 150)) for _ in range(70)]
    )
    with session_settings(spark, settings):
        labels = connected_components(
            create_df(spark, "src long, dst long", edges)
        ).collect()
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    expected = find_components([node for edge in edges for node in edge], edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_resolve_link_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 33)]
    cyclic_edges = [(100, 100), (101, 102), (102, 103), (103, 101)]
    cyclic_edges += [(n, n - 1) for n in range(104, 300)]
    resolved_df = resolve_link_chains(
        create_df(spark, "node long, target long", chain + cyclic_edges)
    )
    assert to_multiset(resolved_df) == to_multiset(
        [(n, 0, n, True) for n, _ in chain]
        + [(n, None, None, False) for n, _ in cyclic_edges]
    )


def test_ancestor_closure_handles_deep_and_cyclic_hierarchies(spark):
    parents = [
        (0, None),
        *((n, n - 1) for n in range(1, 10)),
        (20, 21),
        (21, 20),
        (30, 99),
    ]
    expected = [(n, a) for n in range(10) for a in range(n + 1)]
    expected += [(20, 20), (20, 21), (21, 20), (21, 21), (30, 30)]
    closure_df = build_ancestor_closure(
        create_df(spark, "node long, parent long", parents)
    )
    assert to_multiset(closure_df.where("ancestor != 99")) == to_multiset(expected)


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_finds_all_matching_pairs(spark, max_distance):
    rng = random.Random(6)
    lengths = [0, 1, 2, 3, 8, *range(LONG_TEXT - 3, LONG_TEXT + 4), 70]
    base_texts = ["".join(rng.choices("abé", k=length)) for length in lengths]

    def add_typos(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "z"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    left_rows, right_rows = (
        [
            (n, rng.choice(["x", "x", "x", "y", None]), add_typos(s))
            for n, s in enumerate(base_texts * 8)
        ]
        for _ in range(2)
    )
    expected = [
        (a, b, distance)
        for a, left_block, left_text in left_rows
        for b, right_block, right_text in right_rows
        if left_block
        and left_block == right_block
        and abs(len(left_text) - len(right_text)) <= max_distance
        if (distance := edit_distance(left_text, right_text)) <= max_distance
    ]
    pairs_df = edit_distance_join(
        create_df(
            spark, "a long, block string, text string", [*left_rows, (-1, "x", None)]
        ),
        create_df(spark, "b long, block string, text string", right_rows),
        "block",
        "text",
        max_distance,
    )
    assert to_multiset(pairs_df.select("a", "b", "distance")) == to_multiset(expected)


def test_edit_distance_join_handles_skewed_prefixes(spark, as_if_large):
    rng = random.Random(7)
    prefixes = rng.choices(
        ["acme", "cme", "xacme", "amce", ""], [30, 1, 1, 1, 2], k=150
    )
    texts = [
        prefix + "".join(rng.choices("abc", k=rng.randint(0, 5))) for prefix in prefixes
    ]
    rows = [(n, "x", text) for n, text in enumerate(texts)]
    left_df, right_df = (
        create_df(spark, f"{key} long, block string, text string", rows) for key in "ab"
    )
    pairs_df = edit_distance_join(left_df, right_df, "block", "text", 2)
    assert to_multiset(pairs_df.select("a", "b", "distance")) == to_multiset(
        (a, b, distance)
        for a, left_text in enumerate(texts)
        for b, right_text in enumerate(texts)
        if (distance := edit_distance(left_text, right_text)) <= 2
    )


def test_edit_distance_join_does_not_shuffle_every_variant(spark):
    rng = random.Random(8)
    rows = [
        (n, "x", "".join(rng.choices("abcdefghiklmnoprstu", k=30)))
        for n in range(2_000)
    ]
    left_df, right_df = (
        create_df(spark, f"{key} long, block string, text string", rows) for key in "ab"
    )
    pairs, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: to_multiset(
            edit_distance_join(left_df, right_df, "block", "text", 2).select("a", "b")
        ),
    )
    assert pairs == to_multiset((n, n) for n in range(2_000))
    # Each string has 466 deletion variants, whose hashes alone would take 3,728 bytes.
    assert shuffle_bytes / (2 * len(rows)) < 1_000
