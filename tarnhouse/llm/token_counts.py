"""Count SentencePiece tokens per document without materializing the document's token ids.

No piece spans the boundary between a word and the spaces after it, so a text can be split there
into pre-tokens and their token counts summed. Each distinct pre-token in the corpus is encoded
once, and the counts are joined to the per-document pre-token frequencies.

Word frequencies make this a heavily skewed join key, so the join has two parts. The most frequent
pre-tokens use a map-side join against a bounded lookup table. The rest use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import (
    apply_arrow,
    iter_chunks,
    list_array,
    register_pickle_by_value,
    struct_array,
)
from tarnhouse.llm.corpus import clean_text
from tarnhouse.llm.words import bytes_to_strings, strings_to_bytes
from tarnhouse.operators.skew import HotKeys, lookup_join
from tarnhouse.runtime import shuffle_cleanup_scope, materialize

# Together these cap the lookup table sent to every task at about 20 MB.
COMMON_PRETOKENS = 2**19
COMMON_PRETOKEN_BYTES = 32

# Larger than the default, because bigger chunks have a lower proportion of distinct words.
_CHUNK_BYTES = 4 * 2**20
_SPACE = "▁"
# Appending this protobuf field to a model disables the normaliser's ``add_dummy_prefix`` and
# ``remove_extra_whitespaces``, which were already applied to the text before pre-tokenization.
_KEEP_SPACING = b"\x1a\x04\x18\x00\x20\x00"


def count_tokens(
    docs: DataFrame, model_path: str, max_common_pretokens: int = COMMON_PRETOKENS
) -> DataFrame:
    """Return ``doc_id`` and the ``n_bytes`` and ``n_tokens`` of ``text`` for each row of ``docs``.

    ``n_tokens`` matches SentencePiece's ``encode`` on the full text, regardless of length, without
    BOS and EOS tokens. ``model_path`` is never read on executors. Null text is treated as empty,
    null and duplicate ids are passed through, and empty input produces empty output.
    """
    model = Path(model_path).read_bytes()
    _validate_piece_boundaries(model)
    with shuffle_cleanup_scope(docs.sparkSession):
        vocabulary = materialize(build_pretoken_vocabulary(docs, model))
    is_common = _common_pretoken_filter(vocabulary, max_common_pretokens)
    common_vocab = vocabulary.where(is_common).select("pretoken", "pieces").toArrow()
    rare_vocab = vocabulary.where(f"NOT ({is_common})")

    summary = apply_arrow(
        partial(_summarize, model=model, common=common_vocab.combine_chunks()),
        "common_tokens long, rare array<struct<pretoken: string, frequency: int>>",
        clean_text(),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    summaries = materialize(
        docs.select("doc_id", n_bytes, summary.alias("summary")).selectExpr(
            "monotonically_increasing_id() AS row_key", "doc_id", "n_bytes", "summary.*"
        )
    )

    joined = lookup_join(
        summaries.selectExpr("row_key", "inline(rare)"),
        rare_vocab.select("pretoken", "pieces"),
        "pretoken",
        "inner",
        hot_keys=HotKeys(rare_vocab, "pretoken", counts="occurrences"),
    )
    rare_counts = joined.groupBy("row_key").agg(
        F.expr("sum(bigint(frequency) * pieces) AS tokens")
    )
    return summaries.join(rare_counts, "row_key", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(tokens, 0) AS n_tokens"
    )


def build_pretoken_vocabulary(docs: DataFrame, model: bytes) -> DataFrame:
    """Return each distinct ``pretoken`` with its ``occurrences`` and token count (``pieces``)."""
    register_pickle_by_value()
    partial_counts = docs.select(clean_text()).mapInArrow(
        partial(_count_pretokens, model=model), "pretoken string, occurrences long"
    )
    vocabulary = partial_counts.groupBy("pretoken").agg(
        F.sum("occurrences").alias("occurrences")
    )
    n_pieces = apply_arrow(
        partial(_encoded_lengths, model=model), "int", F.col("pretoken")
    )
    return vocabulary.withColumn("pieces", n_pieces)


def _common_pretoken_filter(vocabulary: DataFrame, limit: int) -> str:
    """Build a SQL predicate that selects up to ``limit`` of the most frequent short pre-tokens."""
    is_short = f"octet_length(pretoken) <= {COMMON_PRETOKEN_BYTES}"
    # Four buckets per doubling of a 64-bit count cap the collected histogram at 256 rows.
    bucket_expr = "floor(4 * log2(occurrences))"
    histogram = (
        vocabulary.where(is_short).groupBy(F.expr(bucket_expr)).count().collect()
    )
    for bucket, count in sorted(histogram, reverse=True):
        limit -= count
        if limit < 0:
            return f"{is_short} AND {bucket_expr} > {bucket}"
    return is_short


def _validate_piece_boundaries(model: bytes) -> None:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
        raise ValueError(
            "The model has pieces that span words, so texts cannot be cut at spaces"
        )


def _pretokenize(
    texts: pa.Array, processor: sentencepiece.SentencePieceProcessor
) -> tuple[pa.Array, np.ndarray]:
    """Normalise texts and split before each run of spaces; return pre-tokens and row indices."""
    normalized = [
        processor.normalize(text) for text in texts.cast(pa.binary()).to_pylist()
    ]
    raw, text_offsets = strings_to_bytes(pa.array(normalized, pa.binary()))
    data = np.frombuffer(raw, np.uint8)
    space = _SPACE.encode()
    spaces = np.flatnonzero(data == space[0])
    spaces = spaces[(data[spaces + 1] == space[1]) & (data[spaces + 2] == space[2])]

    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[spaces[np.diff(spaces, prepend=-len(space) - 1) > len(space)]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, text_offsets))
    )
    return bytes_to_strings(raw, boundaries), rows


def _count_pretokens(
    batches: Iterator[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for batch in batches:
        for texts in iter_chunks(batch[0], _CHUNK_BYTES):
            counts = pc.value_counts(_pretokenize(texts, processor)[0])
            yield pa.record_batch(counts.flatten(), ["pretoken", "occurrences"])


def _encoded_lengths(pretokens: pa.Array, model: bytes) -> pa.Array:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model + _KEEP_SPACING)
    return pa.array(
        map(len, processor.encode(pretokens.to_pylist(), num_threads=1)), pa.int32()
    )


def _summarize(batch: pa.Array, model: bytes, common: pa.Table) -> pa.Array:
    """Return each text's token count from common pre-tokens and its rare pre-token frequencies."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    summaries = []
    for texts in iter_chunks(batch, _CHUNK_BYTES):
        pretokens, rows = _pretokenize(texts, processor)
        encoded = pretokens.dictionary_encode()
        packed_keys, frequencies = np.unique(
            rows << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        rows = packed_keys >> 32
        codes = packed_keys & 0xFFFFFFFF

        n_pieces_by_code = common["pieces"].take(
            pc.index_in(encoded.dictionary, common["pretoken"])
        )
        n_pieces = n_pieces_by_code.fill_null(-1).to_numpy()[codes]
        is_rare = n_pieces < 0
        token_counts = np.bincount(
            rows, np.where(is_rare, 0, n_pieces * frequencies), len(texts)
        )
        rare_pretokens = struct_array(
            pretoken=encoded.dictionary.take(codes[is_rare]),
            frequency=frequencies[is_rare].astype(np.int32),
        )
        summaries.append(
            struct_array(
                common_tokens=token_counts.astype(np.int64),
                rare=list_array(rows[is_rare], rare_pretokens, len(texts)),
            )
        )
    return pa.concat_arrays(summaries)
