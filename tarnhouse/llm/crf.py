"""A linear-chain conditional random field (CRF) that tags words using shape and context features.

Each line of a text is one sequence. A word's label is a span kind, or 0 outside any span (Lafferty,
McCallum and Pereira, 2001). All lines in a chunk are batched, one vectorised step per position.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnhouse.llm.lbfgs import dot, minimise
from tarnhouse.llm.words import (
    WordOffsets,
    concat_aranges,
    find_sorted,
    hash_ranges,
    mix64,
    strings_to_bytes,
    hash_with_tags,
)

# Each word is scored using the features of the words at these relative offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1)
# Longer lines are split into several sequences and decoded in parallel. Context features and
# spans still extend across the split points.
MAX_SEQUENCE_WORDS = 1_024
# Leading and trailing punctuation is stripped from spans, as it belongs to the enclosing sentence.
_OPENING, _CLOSING = "\"'<[", string.punctuation

_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b"a" * 128,
)
_LINE_END = " "


class Span(NamedTuple):
    """A range of code points, ``end`` exclusive."""

    kind: str
    start: int
    end: int


class PackedSequences:
    """Lines of text packed in time-major order: all first words, then all second words, and so on.

    Sequences are sorted longest first, so each of the ``steps`` continues a prefix of the previous
    step. ``order`` maps packed positions to word indices, and ``neighbours[c]`` maps them to the
    ``features`` column of the word at offset ``CONTEXT_OFFSETS[c]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = WordOffsets(texts)
        _, _, lengths = self.words.lines()
        self.place_in_line = concat_aranges(lengths)
        words_to_line_end = np.repeat(lengths, lengths) - self.place_in_line

        timesteps = self.place_in_line % MAX_SEQUENCE_WORDS
        batch_sizes = np.bincount(timesteps)
        self.steps = [
            slice(*bounds) for bounds in pairwise([0, *np.cumsum(batch_sizes).tolist()])
        ]
        starts = np.flatnonzero(timesteps == 0)
        starts = starts[
            np.argsort(-np.diff(starts, append=len(timesteps)), kind="stable")
        ]
        self.order = starts[concat_aranges(batch_sizes)] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )

        encoded = self.words.strings().dictionary_encode()
        self.features = word_features(
            pa.concat_arrays([encoded.dictionary, pa.array([_LINE_END])])
        )
        self.neighbours = [
            np.where(
                (self.place_in_line >= -offset) & (words_to_line_end > offset),
                np.roll(encoded.indices.to_numpy(), -offset),
                len(encoded.dictionary),
            )[self.order]
            for offset in CONTEXT_OFFSETS
        ]

    def links(self) -> list[tuple[slice, slice]]:
        """Return pairs of equal-length slices that align packed words with their successors."""
        return [
            (slice(prev.start, prev.start + curr.stop - curr.start), curr)
            for prev, curr in pairwise(self.steps)
        ]


def word_features(words: pa.Array) -> np.ndarray:
    """Return four hashed features per word, as an array of shape ``(4, len(words))``.

    For ``Tel.555-0100`` these are the word shape ``Aa.9-9``, the detailed shape ``Aa.999-9999``,
    the capitalisation, and the lowercased word with leading and trailing punctuation stripped.
    """
    raw, offsets = strings_to_bytes(words)
    char_classes = np.frombuffer(raw.translate(_SHAPES), np.uint8)
    is_run_start = np.diff(char_classes, prepend=np.uint8(0)) != 0
    is_run_start[offsets[:-1]] = True

    def hash_shapes(mask: np.ndarray) -> np.ndarray:
        shape_offsets = np.searchsorted(np.flatnonzero(mask), offsets)
        return hash_ranges(
            char_classes[mask].tobytes(), shape_offsets[:-1], shape_offsets[1:]
        )

    upper_flags = [
        pc.utf8_is_upper(part) for part in (pc.utf8_slice_codeunits(words, 0, 1), words)
    ]
    normalised, normalised_offsets = strings_to_bytes(
        pc.utf8_lower(pc.ascii_trim(words, string.punctuation))
    )
    features = (
        hash_shapes(is_run_start),
        hash_shapes(is_run_start | (char_classes == ord("9"))),
        np.dot([1, 2], [flag.to_numpy(False) for flag in upper_flags]).astype(
            np.uint64
        ),
        hash_ranges(normalised, normalised_offsets[:-1], normalised_offsets[1:]),
    )
    return np.stack(
        [hash_with_tags(mix64(values), i) for i, values in enumerate(features)]
    )


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> np.ndarray:
    """Decode the best labels in packed order, given ``emissions`` of shape (labels, positions)."""
    path_scores = emissions.copy()
    step_pairs = sequences.links()
    for prev, curr in step_pairs:
        path_scores[:, curr] += (
            path_scores[:, None, prev] + transitions[:, :, None]
        ).max(0)
    labels = path_scores.argmax(0)
    for prev, curr in reversed(step_pairs):
        labels[prev] = (path_scores[:, prev] + transitions[:, labels[curr]]).argmax(0)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, label marginals and expected transition counts."""
    max_scores = emissions.max(0)
    forward = np.exp(emissions - max_scores)
    exp_transitions = np.exp(transitions)
    step_pairs = sequences.links()
    for prev, curr in step_pairs:
        forward[:, curr] *= dot(
            exp_transitions.T, forward[:, prev] / forward[:, prev].sum(0)
        )
    normalisers = forward.sum(0)
    forward /= normalisers

    marginals = forward.copy()
    expected_counts = np.zeros_like(exp_transitions)
    for prev, curr in reversed(step_pairs):
        backward = marginals[:, curr] / dot(exp_transitions.T, forward[:, prev])
        expected_counts += exp_transitions * dot(forward[:, prev], backward.T)
        marginals[:, prev] = forward[:, prev] * dot(exp_transitions, backward)
    return max_scores.sum() + np.log(normalisers).sum(), marginals, expected_counts


@dataclass(frozen=True)
class CrfTagger:
    """A trained CRF. ``weights[c, f, label]`` scores ``features[f]`` at ``CONTEXT_OFFSETS[c]``.

    The last row of weights is zero and is used for all features not seen in training.
    """

    kinds: list[str]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        max_iterations: int = 100,
        l2_penalty: float = 0.05,
        min_feature_count: int = 3,
    ) -> CrfTagger:
        """Fit a tagger by maximising the L2-regularised conditional log-likelihood of the spans."""
        sequences = PackedSequences(pa.array(texts, pa.string()))
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        n_labels = len(kinds) + 1
        one_hot = np.eye(n_labels)[
            :, _word_labels(sequences.words, spans, kinds)[sequences.order]
        ]
        observed_transitions = np.zeros((n_labels, n_labels))
        for prev, curr in sequences.links():
            observed_transitions += dot(one_hot[:, prev], one_hot[:, curr].T)

        current_word_features = sequences.features[
            :, sequences.neighbours[CONTEXT_OFFSETS.index(0)]
        ]
        unique_features, counts = np.unique(current_word_features, return_counts=True)
        features = np.union1d(
            unique_features[counts >= min_feature_count], sequences.features[:, -1]
        )
        feature_ids = find_sorted(features, sequences.features) % (len(features) + 1)
        shape = (len(CONTEXT_OFFSETS), len(features) + 1, n_labels)

        def build_tagger(params: np.ndarray) -> CrfTagger:
            weights, transitions = np.split(params, [-n_labels * n_labels])
            return cls(
                kinds,
                features,
                weights.reshape(shape),
                transitions.reshape(n_labels, n_labels),
            )

        def count_features(
            label_probs: np.ndarray, transition_counts: np.ndarray
        ) -> np.ndarray:
            sums = np.zeros(shape)
            for c, word_ids in enumerate(sequences.neighbours):
                for label, probs in enumerate(label_probs):
                    word_sums = np.tile(
                        np.bincount(word_ids, probs, feature_ids.shape[1]),
                        len(feature_ids),
                    )
                    sums[c, :-1, label] = np.bincount(
                        feature_ids.ravel(), word_sums, shape[1]
                    )[:-1]
            return np.append(sums, transition_counts)

        observed = count_features(one_hot, observed_transitions)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_tagger(params)
            log_z, *expected = forward_backward(
                model.scores(sequences), model.transitions, sequences
            )
            loss = log_z - dot(params, observed) + l2_penalty / 2 * dot(params, params)
            return loss, count_features(*expected) - observed + l2_penalty * params

        return build_tagger(
            minimise(objective, np.sqrt(observed + 1), max_iterations).astype(
                np.float32
            )
        )

    def scores(self, sequences: PackedSequences) -> np.ndarray:
        """Return emission scores by label and packed position, scoring each distinct word once."""
        feature_ids = find_sorted(self.features, sequences.features)
        emissions = np.zeros(
            (len(sequences.order), len(self.transitions)), self.weights.dtype
        )
        for weights, word_ids in zip(self.weights, sequences.neighbours):
            emissions += weights.take(feature_ids, axis=0).sum(0).take(word_ids, axis=0)
        return np.ascontiguousarray(emissions.T)

    def find_spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict each text's spans, merging consecutive words in a line that share a label."""
        sequences = PackedSequences(texts)
        words = sequences.words
        labels = np.zeros(len(sequences.order), int)
        labels[sequences.order] = viterbi(
            self.scores(sequences), self.transitions, sequences
        )
        first = np.flatnonzero(
            (np.diff(labels, prepend=-1) != 0) | (sequences.place_in_line == 0)
        )
        last = np.append(first, len(labels))[1:] - 1
        first, last = first[labels[first] > 0], last[labels[first] > 0]
        rows = words.rows[first]
        starts, ends = words.code_points(
            np.stack([words.starts[first], words.ends[last]]), rows
        )

        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, first_word, last_word, start, end in zip(
            rows, first, last, starts.tolist(), ends.tolist()
        ):
            span_text = words.raw[
                words.starts[first_word] : words.ends[last_word]
            ].decode()
            start += len(span_text) - len(span_text.lstrip(_OPENING))
            end -= len(span_text) - len(span_text.rstrip(_CLOSING))
            if start < end:
                spans[row].append(Span(self.kinds[labels[first_word] - 1], start, end))
        return spans


def _word_labels(
    words: WordOffsets, spans: Sequence[Sequence[Span]], kinds: list[str]
) -> np.ndarray:
    """Label each word with the kind of the span it overlaps, or 0 if there is none."""
    starts, ends = words.code_points(np.stack([words.starts, words.ends]), words.rows)
    labels = np.zeros(len(words.rows), int)
    for text_spans, end, count in zip(spans, np.cumsum(words.counts), words.counts):
        word_slice = slice(end - count, end)
        for span in text_spans:
            overlaps = (starts[word_slice] < span.end) & (ends[word_slice] > span.start)
            labels[word_slice][overlaps] = kinds.index(span.kind) + 1
    return labels
