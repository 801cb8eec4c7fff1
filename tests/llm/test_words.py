"""Test that vectorized tokenization matches plain Python string handling."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.llm.batches import iter_chunks
from tarnhouse.llm.bloom import BloomFilter
from tarnhouse.llm.corpus import sample_ids
from tarnhouse.llm.lbfgs import minimise
from tarnhouse.llm.words import WordOffsets
from tests.llm.corpora import split_words
from tests.support import to_multiset

TEXTS = st.lists(st.text("ab \n\té😀\x00", max_size=40), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_offsets_and_hashes_match_reference_tokenizer(texts):
    words = WordOffsets(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    starts, ends = words.code_points(np.stack([words.starts, words.ends]), words.rows)
    assert words.strings().to_pylist() == expected
    assert [
        texts[row][start:end] for row, start, end in zip(words.rows, starts, ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_normalization_ignores_unicode_case_and_punctuation():
    normalized = WordOffsets.folded(pa.array(["«École»—d’ÉTÉ,\u00a02024!"]))
    assert normalized.strings().to_pylist() == ["école", "d", "été", "2024"]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 50))
def test_iter_chunks_yields_each_text_once_without_splitting(texts, size):
    assert [
        text
        for chunk in iter_chunks(pa.array(texts), size)
        for text in chunk.to_pylist()
    ] == texts


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    key = F.xxhash64("id")
    for num_cells, max_matches in ((2**20, 510), (4, 5_000)):
        might_contain = BloomFilter(spark.range(500), key, num_cells).may_hold(key)
        matched_ids = {
            row.id for row in spark.range(5_000).where(might_contain).collect()
        }
        assert matched_ids >= set(range(500)) and len(matched_ids) <= max_matches


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(1_000).selectExpr("nullif(id % 700, 0) AS doc_id")
    sample = to_multiset(sample_ids(ids_df, 50))
    assert len(sample) == sum(sample.values()) == 50 and (None,) not in sample
    assert sample == to_multiset(sample_ids(ids_df.repartition(3), 50))


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    curvature = np.logspace(0, 3, 6)
    optimum = np.arange(6.0)

    def loss_and_gradient(point):
        return curvature @ (point - optimum) ** 2 / 2, curvature * (point - optimum)

    assert np.allclose(minimise(loss_and_gradient, np.ones(6), 200), optimum, atol=1e-2)
