"""Check mixture targets against iterative reallocation, and validate block schedules and text."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tarnhouse.llm import jobs
from tarnhouse.llm.mixing import mix_sources
from tarnhouse.runtime import session_settings
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import to_multiset, get_query_plan

SOURCES = ["hot", "hot", "hot", "b", "Z", "é", None]
ROWS = [(n, generate_text(n, 5 + n % 90), SOURCES[n % 7]) for n in range(210)]


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        s for s in sizes if weights.get(s, 0) > 0
    }
    while uncapped_sources:
        scale = budget / sum(weights[source] for source in uncapped_sources)
        capped_sources = {
            s for s in uncapped_sources if scale * weights[s] > max_epochs * sizes[s]
        }
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        budget -= sum(targets[source] for source in capped_sources)
        uncapped_sources -= capped_sources
    return targets


def compute_source_sizes(rows):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def assert_meets_targets(usage, targets, max_epochs):
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) < 1
        full_epochs = sum(row.taken for row in source_rows) // max(
            source_rows[0].source_size, 1
        )
        epoch_limit = min(full_epochs + 1, math.ceil(max_epochs))
        assert all(
            full_epochs * row.size <= row.taken <= epoch_limit * row.size
            for row in source_rows
        )


def test_training_mixture_meets_targets_on_edge_cases_without_udfs(spark, as_if_large):
    rows = [*ROWS, *edge_case_rows(), (500, " ", "blank")]
    sizes = compute_source_sizes(rows)
    sorted_sources = [*sorted(source for source in sizes if source), None]
    weights = {source: [3, 1, 2][n % 3] for n, source in enumerate(sorted_sources)}
    mixture = jobs.training_mixture(create_documents_df(spark, rows))
    usage = mixture.usage().collect()
    assert to_multiset(row[:3] for row in usage) == to_multiset(
        (n, len(split_words(t)), sizes[s]) for n, t, s in rows
    )
    assert_meets_targets(
        usage, compute_expected_targets(sizes, weights, 1.5 * sum(sizes.values()), 2), 2
    )
    segments = mixture.texts().collect()
    assert sum(len(split_words(segment.text)) for segment in segments) == sum(
        row.taken for row in usage
    )
    plan = get_query_plan(mixture.texts())
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert plan.count("Exchange hashpartitioning(key#") == 1


def test_blocks_are_fixed_size_evenly_interleaved_and_match_source_text(spark):
    weights = {"hot": 4, "b": 2, None: 1.5, "é": 0, "absent": 9}
    options = {"total_share": 0.9, "max_epochs": 1.5, "block_words": 16}
    mixture = mix_sources(create_documents_df(spark, ROWS), weights, **options)
    sizes = compute_source_sizes(ROWS)
    targets = compute_expected_targets(sizes, weights, 0.9 * sum(sizes.values()), 1.5)
    assert_meets_targets(mixture.usage().collect(), targets, 1.5)

    segments = mixture.texts().orderBy("slot", "offset").collect()
    block_sizes, source_by_slot = Counter(), {}
    for segment in segments:
        assert segment.offset == block_sizes[segment.slot]
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        block_sizes[segment.slot] += segment.n_words
        words = split_words(ROWS[segment.doc_id][1])[segment.first_word :][
            : segment.n_words
        ]
        assert (
            split_words(segment.text) == words
            and segment.text in ROWS[segment.doc_id][1]
        )
    assert sum(size != 16 for size in block_sizes.values()) <= 3

    block_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for count, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - count * block_counts[s] / len(source_by_slot)) < 4
            for s in block_counts
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun = to_multiset(
            mix_sources(
                create_documents_df(spark, ROWS[::-1]), weights, **options
            ).texts()
        )
    reseeded = to_multiset(
        mix_sources(
            create_documents_df(spark, ROWS), weights, seed=1, **options
        ).texts()
    )
    assert rerun == to_multiset(segments) != reseeded


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_empty_table_or_empty_text(spark, rows):
    usage_df = jobs.training_mixture(create_documents_df(spark, rows)).usage()
    assert to_multiset(usage_df) == to_multiset(
        [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows]
    )
