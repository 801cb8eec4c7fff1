"""Check near-duplicate clusters against all-pairs Jaccard similarity on full shingle sets."""

import random
import re
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest

from tarnhouse.llm import jobs
from tarnhouse.llm.bottom_k import SimilarityConfig
from tarnhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tarnhouse.runtime import session_settings
from tests.brute_force import find_components
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import LARGE_DATA_CONF, assert_matches_sql, to_multiset


def get_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_deduplicate(rows, similarity):
    shingle_sets = [
        (doc_id, get_shingles(text, similarity.shingle_words))
        for doc_id, text, _ in rows
    ]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if Fraction(len(x & y), len(x) + len(y) - len(x & y)) >= similarity.ratio
    ]
    clusters = find_components([doc_id for doc_id, _ in valid_docs], edges)
    canonical_ids = {doc_id: min(cluster) for cluster in clusters for doc_id in cluster}
    return [
        (n, len(shingles), canonical_ids.get(n, n), canonical_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [f"new{rng.random()}"]]
        )
    return " ".join(words)


def generate_duplicate_clusters():
    """Generate a large cluster, a transitive chain, small clusters, boilerplate and exact duplicates."""
    rng = random.Random(7)
    texts = [
        apply_random_edits(generate_text("crowd", 150), rng.randint(0, 9), rng)
        for _ in range(90)
    ]
    texts.append(generate_text("chain", 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    for n in range(30):
        texts += [
            apply_random_edits(generate_text(n, 6 + 4 * n), rng.randint(0, 3), rng)
            for _ in range(2 + n % 3)
        ]
    texts += [
        f"{generate_text('footer', 80)} {generate_text(-n, rng.randint(1, 40))}"
        for n in range(1, 30)
    ]
    texts += [
        generate_text("copy", 40),
        generate_text("copy", 40).replace("ba", "BA"),
        "one",
        "ONE two",
    ] * 8
    ids = rng.sample(range(-500, 500), len(texts))
    return [(doc_id, text, "web") for doc_id, text in zip(ids, texts)]


@pytest.mark.parametrize(
    "similarity, block_documents, settings",
    [(SimilarityConfig(3, 0.85), 8, {}), (SimilarityConfig(), 128, LARGE_DATA_CONF)],
)
def test_clusters_match_brute_force_across_block_sizes(
    spark, similarity, block_documents, settings
):
    rows = generate_duplicate_clusters() + edge_case_rows()
    with session_settings(spark, settings):
        actual = to_multiset(
            find_near_duplicates(
                create_documents_df(spark, rows), similarity, block_documents
            )
        )
    assert actual == to_multiset(brute_force_deduplicate(rows, similarity))


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    words = [f"w{n}" for n in range(104)]
    # 100, 80 and 63 shingles: Jaccard similarity is exactly 0.8 for docs 0 and 1, and 0.79 for 1 and 2.
    rows = [
        (n, " ".join(words[:size]), "web") for n, size in enumerate([104, 84, 67])
    ] + edge_case_rows()
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = {doc_id for doc_id, _, _ in rows} - {1}
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(doc_id,) for doc_id in [*expected_ids, None]]
    )


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.5, sketch_size=16)


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sql = (
        Path(jobs.__file__)
        .with_name("sql")
        .joinpath("near_duplicate_groups.sql")
        .read_text()
    )
    assert_matches_sql(jobs.near_duplicate_groups(spark, data_dir), data_dir, sql)
