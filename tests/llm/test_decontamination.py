"""Compare greedy string tiling, with and without the seed join, to a brute-force reference."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm import jobs
from tarnhouse.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_matches,
)
from tarnhouse.llm.tiling import greedy_tiles
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, create_df, read_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []
    while True:
        match_lengths = {}
        for i in reversed(range(len(item))):
            for t in reversed(range(len(text))):
                if item[i] is not None and item[i] == text[t]:
                    match_lengths[i, t] = match_lengths.get((i + 1, t + 1), 0) + 1
        neg_length, i, t = min(
            ((-n, i, t) for (i, t), n in match_lengths.items()), default=(0, 0, 0)
        )
        if -neg_length < min_length:
            return tiles
        tiles.append((i, t, -neg_length))
        item[i : i - neg_length] = text[t : t - neg_length] = [None] * -neg_length


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(deadline=None, database=None, max_examples=300)
@given(
    *[st.lists(st.sampled_from([0, 0, 0, 1, -2, None]), max_size=70)] * 2,
    st.integers(1, 5),
)
def test_running_karp_rabin_tiling_matches_brute_force(item, text, min_length):
    assert greedy_tiles(item, text, min_length) == brute_force_tiles(
        item, text, min_length
    )


def test_seed_join_finds_all_matches_with_shared_templates(spark, as_if_large):
    rng = random.Random(3)
    template = "which one of the following is true"
    items = [
        (n, f"{template} {generate_text(n, rng.choice([4, 12, 25]))}")
        for n in range(14)
    ]
    rows = []
    for n in range(60):
        words = rng.choice(items)[1].split()
        split_points = sorted(rng.sample(range(len(words) + 1), 4))
        passages = [
            " ".join(words[a:b])
            for a, b in zip([0, *split_points], [*split_points, None])
        ]
        rows.append(
            (n, f" {generate_text(100 + n, 5)} ".join(rng.sample(passages, 4)), "web")
        )
    expected = []
    for doc_id, text, _ in rows:
        for item_id, item in items:
            tiles = brute_force_tiles(tokenize(item), tokenize(text), 4)
            expected.append(
                (doc_id, item_id, sum(tile[2] for tile in tiles) / len(tokenize(item)))
            )
    matches_df = find_matches(
        create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert to_multiset(matches_df.drop("tiles")) == to_multiset(
        [row for row in expected if row[2] >= 0.5]
    )
    assert 20 < len({row.doc_id for row in matches_df.collect()}) < 60


def test_detects_and_locates_reordered_item_among_edge_cases(spark):
    first = "Élan vital was coined by whom"
    second = "and in which year did it appear"
    leaked_text = (
        f"Intro é😀. {second.upper()}? Unrelated words. «{first.replace(' ', ', ')}»"
    )
    items = [
        (7, f"{first} {second}?"),
        (3, f"{first} {second}"),
        (None, None),
        (5, ""),
        (6, "one"),
    ]
    rows = [
        (1, leaked_text, "web"),
        (1, generate_text(1, 90), "web"),
        (None, leaked_text, None),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = add_conflicting_columns(create_df(spark, BENCHMARK_SCHEMA, items))

    report = contamination_report(docs_df, benchmark_df).collect()
    assert to_multiset([row[:5] for row in report]) == to_multiset(
        [
            (n, True, 1, 3, 1.0) if text == leaked_text else (n, False, 0, None, 0.0)
            for n, text, _ in rows
        ]
    )
    tiles = next(row.tiles for row in report if row.contaminated)
    assert [(leaked_text[t.start : t.end], t.item_token) for t in tiles] == [
        (second.upper(), 6),
        (first.replace(" ", ", "), 0),
    ]

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text", "source")) == to_multiset(
        [r for r in rows if r[1] != leaked_text]
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d")]), ([(1, "a b c d", "web")], [])]
)
def test_empty_tables(spark, rows, items):
    report_df = contamination_report(
        create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert [row.contaminated for row in report_df.collect()] == [False] * len(rows)


def test_job_flags_documents_containing_benchmark_items(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    items = [
        " ".join(tokenize(row["text"])) for row in read_rows(data_dir, "benchmark")
    ]
    rows = read_rows(data_dir, "documents")
    texts = {row["doc_id"]: " ".join(tokenize(row["text"])) for row in rows}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = (
        jobs.benchmark_contamination(spark, data_dir).where("contaminated").collect()
    )
    assert (
        exact_match_ids
        and {row.doc_id for row in flagged if len(row.tiles) == row.coverage}
        == exact_match_ids
    )
    assert len(flagged) < 1.3 * len(exact_match_ids)
