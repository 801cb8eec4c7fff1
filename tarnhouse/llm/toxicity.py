"""Score toxicity using weak supervision.

1. Lexicon and regex labelling functions each cast a noisy vote on a text. If some documents are
   labelled, additional lexicons are induced from them to cover languages the built-in ones lack.
2. A generative label model estimates the labelling functions' accuracies and correlations from
   their votes on the whole corpus, and converts each document's votes to a posterior probability.
3. A logistic regression over hashed words, word stems and the labelling functions' match counts is
   trained on those posteriors. It produces the final scores and generalises to words that no
   labelling function covers.

A score depends only on the text and the model. Each input row produces one output row, so null and
duplicate ids are passed through. Null text is treated as empty, text is never truncated, and empty
input produces empty output. Null labels are ignored, and a document with conflicting labels is
treated as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import (
    apply_to_text,
    iter_chunks,
    list_array,
    register_pickle_by_value,
    struct_array,
)
from tarnhouse.llm.corpus import clean_text, sample_ids
from tarnhouse.llm.label_model import LabelModel, fit_label_model, vote
from tarnhouse.llm.lbfgs import dot, minimise
from tarnhouse.llm.words import WordOffsets, mix64
from tarnhouse.runtime import materialize

MAX_TRAINING_ROWS = 10_000
# Number of hash buckets for words and stems, which bounds the lexicon table and weight vector.
BUCKETS = 2**22
STEM_BYTES = 6
ITERATIONS = 50
# Term features are numerous and mostly noise, so they get a stronger L2 penalty than the signals.
TERM_PENALTY, SIGNAL_PENALTY = 20.0, 0.05

# Abusive English words by category, included for detection only.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers clown jerk dimwit halfwit",
    "contempt": "worthless pathetic disgusting despicable vile stupid dumb brainless repulsive",
    "dehumanising": "scum trash filth vermin subhuman parasites scumbag lowlife",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole dickhead cunt",
}
# Regexes applied to lowercased text: name-calling, threats, dismissals and masked profanity.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:(?:such|so|an?) )*(?:idiot|moron|stupid|dumb|loser)",
    "threats": r"\b(?:(?:kill|hurt|beat|strangle) you|kill yourself|(?:hope you|go) die)\b",
    "dismissals": r"\b(?:shut up|go to hell|screw you|piss off|nobody likes you|hate you)\b",
    "masked_words": r"\b(?:f\*+c?k|sh\*+t|b\*+tch|a\*\*hole)",
}
INDUCED = ("induced_words", "induced_stems")
# Thresholds for inducing a term: toxic document frequency and toxic-to-clean density ratio.
MIN_TERM_DOCUMENTS = 3
MIN_TERM_RATIO = 20

_LEXICON_NAMES = (*LEXICONS, *INDUCED)
_SIGNALS = ("n_words", *_LEXICON_NAMES, "listed", *PATTERNS)


def _density_vote(hits_col: str, min_hits: int, max_words_per_hit: int) -> Column:
    return vote(
        f"{hits_col} >= {min_hits} AND {hits_col} * {max_words_per_hit} >= n_words",
        f"{hits_col} = 0",
    )


def _build_labeling_functions() -> dict[str, Column]:
    """Build vote expressions over the signal columns. ``listed`` counts words in any lexicon."""
    return {
        "listed_often": vote(
            "listed >= 2 AND listed * 200 >= n_words", "listed * 400 < n_words"
        ),
        "listed_densely": _density_vote("listed", 3, 100),
        **{name: _density_vote(name, 1, 400) for name in LEXICONS},
        **{name: _density_vote(name, 2, 200) for name in INDUCED},
        **{name: vote(f"{name} > 0", f"{name} = 0") for name in PATTERNS},
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    ``listed[bucket]`` is a bitmask of the lexicons that contain the bucket's term.
    """

    voters: LabelModel
    listed: np.ndarray
    term_weights: np.ndarray
    signal_weights: np.ndarray

    def score(self) -> Column:
        """Return an expression for the probability that the ``text`` column is toxic."""
        return apply_to_text(self._score_texts, "double")

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        terms = _HashedTerms(texts)
        rows, buckets, values = terms.features()
        margins = dot(_dense_features(terms.signals(self.listed)), self.signal_weights)
        margins += np.bincount(rows, self.term_weights[buckets] * values, len(texts))
        return pa.array(_sigmoid(margins))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the label model on all ``docs`` and the classifier on up to ``max_training_rows``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Up to half of the training rows are sampled
    from the labelled documents, and only their labels are used. The other half is sampled from all
    documents.
    """
    training_ids = _training_ids(docs, labels, max_training_rows // 2)
    flagged_docs = docs.select("doc_id", "text").join(
        F.broadcast(training_ids), "doc_id", "left"
    )
    sample = materialize(
        flagged_docs.where("is_chosen")
        .groupBy("doc_id", "toxic")
        .agg(F.max(clean_text()).alias("text"))
    )
    lexicon_masks = _lexicon_table(sample.where("toxic IS NOT NULL"))

    signal_schema = ", ".join(f"{name} long" for name in _SIGNALS)
    signals = apply_to_text(
        lambda t: struct_array(**_HashedTerms(t).signals(lexicon_masks)), signal_schema
    )
    votes = _build_labeling_functions()
    label_model = fit_label_model(
        flagged_docs.select("toxic", signals.alias("of")).select("toxic", "of.*"),
        votes,
        known=F.col("toxic"),
        correlated=True,
    )

    features = apply_to_text(_feature_lists, "buckets array<int>, values array<float>")
    featurized = sample.select(
        "*", signals.alias("of"), features.alias("terms")
    ).select("*", "of.*")
    posterior = F.coalesce(F.col("toxic").cast("double"), label_model.posterior(votes))
    training_data = featurized.select(
        "doc_id", posterior.alias("posterior"), *_SIGNALS, "terms.*"
    )
    return ToxicityModel(
        label_model,
        lexicon_masks,
        *_fit_classifier(training_data.toArrow().sort_by("doc_id")),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row of ``docs``."""
    return docs.select("doc_id", model.score().alias("score"))


class _HashedTerms:
    """Hashed words and stems for a chunk of texts. Words use even buckets and stems odd ones."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._words = WordOffsets.folded(texts)
        self.words, self.stems = (
            (mix64(self._words.hashes(max_bytes)) % np.uint64(BUCKETS // 2)).astype(
                np.int64
            )
            * 2
            + parity
            for parity, max_bytes in enumerate([None, STEM_BYTES])
        )

    def signals(self, lexicon_masks: np.ndarray) -> dict[str, np.ndarray]:
        """Return each text's word count, match count per lexicon and regex match flags."""
        masks = lexicon_masks[self.words] | lexicon_masks[self.stems]
        rows, masks = self._words.rows[masks > 0], masks[masks > 0]
        signals = {"n_words": self._words.counts}
        signals |= {
            name: self._words.per_text(rows[masks >> bit & 1 > 0])
            for bit, name in enumerate(_LEXICON_NAMES)
        }
        signals["listed"] = self._words.per_text(rows)
        lowercased = pc.ascii_lower(self._texts)
        for name, pattern in PATTERNS.items():
            signals[name] = (
                pc.match_substring_regex(lowercased, pattern)
                .cast(pa.int64())
                .to_numpy()
            )
        return signals

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies in sparse COO form: (rows, buckets, frequencies)."""
        keys = self._words.rows * BUCKETS + np.stack([self.words, self.stems])
        keys, frequencies = np.unique(keys, return_counts=True)
        return keys // BUCKETS, keys % BUCKETS, frequencies

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return :meth:`counts` normalised per 100 words, so text length does not bias scores."""
        rows, buckets, frequencies = self.counts()
        return (
            rows,
            buckets,
            _smoothed_density(frequencies, self._words.counts[rows]).astype(np.float32),
        )


def _training_ids(
    docs: DataFrame, labels: DataFrame | None, sample_size: int
) -> DataFrame:
    """Sample at most ``2 * sample_size`` ids, with the ``toxic`` label where available."""
    sampled = sample_ids(docs, sample_size).withColumn("toxic", F.lit(None).cast("int"))
    if labels is not None:
        valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
            "toxic IN (0, 1)"
        )
        sampled = sampled.union(
            valid_labels.join(
                F.broadcast(sample_ids(valid_labels, sample_size)), "doc_id"
            )
        )
    deduplicated = sampled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return materialize(deduplicated.withColumn("is_chosen", F.lit(True)))


def _lexicon_table(labelled: DataFrame) -> np.ndarray:
    """Build per-bucket bitmasks for the built-in lexicons and those induced from labelled data."""
    lexicon_masks = np.zeros(BUCKETS, np.uint8)
    for bit, entries in enumerate(LEXICONS.values()):
        lexicon_masks[_HashedTerms(pa.array([entries])).words] |= 1 << bit

    register_pickle_by_value()
    bytes_by_label = dict(
        labelled.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    expected_ratio = (bytes_by_label.get(1, 0) + 1) / (bytes_by_label.get(0, 0) + 1)
    induced_terms = (
        labelled.select("text", "toxic")
        .mapInArrow(_count_terms, "bucket long, in_toxic long, in_clean long")
        .groupBy("bucket")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .where(F.col("in_toxic") >= MIN_TERM_DOCUMENTS)
        .where(
            F.col("in_toxic")
            >= MIN_TERM_RATIO * expected_ratio * (F.col("in_clean") + 1.5)
        )
    )
    buckets = induced_terms.select("bucket").toArrow()["bucket"].to_numpy()
    lexicon_masks[buckets] |= (1 << len(LEXICONS) + buckets % 2).astype(np.uint8)
    return lexicon_masks


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean documents, per chunk."""
    for batch in batches:
        for toxic in pc.unique(batch["toxic"]).to_pylist():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["toxic"], toxic))
            ):
                buckets, counts = np.unique(
                    _HashedTerms(texts).counts()[1], return_counts=True
                )
                columns = [buckets, counts * toxic, counts * (1 - toxic)]
                yield pa.record_batch(columns, ["bucket", "in_toxic", "in_clean"])


def _feature_lists(texts: pa.Array) -> pa.StructArray:
    rows, buckets, values = _HashedTerms(texts).features()
    as_lists = partial(list_array, rows, n_rows=len(texts))
    return struct_array(
        buckets=as_lists(buckets.astype(np.int32)), values=as_lists(values)
    )


def _smoothed_density(hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return hits per 100 words, smoothed so that a hit in a very short text counts about once."""
    return 100 * hits / (n_words + 100)


def _dense_features(signals: dict[str, np.ndarray]) -> np.ndarray:
    densities = [
        _smoothed_density(signals[name], signals["n_words"])
        for name in (*_LEXICON_NAMES, "listed")
    ]
    pattern_flags = [signals[name] for name in PATTERNS]
    return np.column_stack(
        [np.ones(len(signals["n_words"])), *np.log1p(densities), *pattern_flags]
    )


class _SparseRows:
    """Sparse document-term matrix of the training data, with a column per bucket in ``is_used``.

    Products are computed in blocks of a few hundred rows to keep temporary arrays small.
    """

    def __init__(self, training_data: pa.Table) -> None:
        batches = training_data.to_batches(max_chunksize=256)
        self.is_used = np.zeros(BUCKETS, bool)
        for batch in batches:
            self.is_used[batch["buckets"].flatten()] = True
        bucket_to_column = np.cumsum(self.is_used) - 1
        self.n_columns = bucket_to_column[-1] + 1
        self._blocks = []
        row_offset = 0
        for batch in batches:
            lengths = batch["buckets"].value_lengths().to_numpy()
            columns = bucket_to_column[batch["buckets"].flatten()]
            values = batch["values"].flatten()
            self._blocks.append((row_offset, lengths, columns, values.to_numpy()))
            row_offset += len(batch)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        sums = [np.zeros(0)]
        for _, lengths, columns, values in self._blocks:
            products = np.append(column_weights[columns] * values, 0)
            sums.append(
                np.add.reduceat(products, np.cumsum(lengths) - lengths) * (lengths > 0)
            )
        return np.concatenate(sums)

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        sums = np.zeros(self.n_columns)
        for row_offset, lengths, columns, values in self._blocks:
            weights = np.repeat(
                row_weights[row_offset : row_offset + len(lengths)], lengths
            )
            np.add.at(sums, columns, weights * values**power)
        return sums


def _fit_classifier(training_data: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Fit term and signal weights by minimising L2-regularised cross-entropy to the posteriors.

    One empty, non-toxic example is appended so that the training set is never empty.
    """
    target = np.append(training_data["posterior"].to_numpy(), 0)
    dense = _dense_features(
        {name: np.append(training_data[name].to_numpy(), 0) for name in _SIGNALS}
    )
    term_matrix = _SparseRows(training_data)
    n_terms = term_matrix.n_columns
    penalties = np.repeat([TERM_PENALTY, SIGNAL_PENALTY], [n_terms, dense.shape[1]])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = dot(dense, weights[n_terms:]) + np.append(
            term_matrix.row_sums(weights), 0
        )
        residuals = _sigmoid(margins) - target
        l2_gradient = penalties * weights
        gradient = np.append(term_matrix.column_sums(residuals), dot(residuals, dense))
        loss = (
            np.logaddexp(0, margins).sum()
            - dot(target, margins)
            + dot(l2_gradient, weights) / 2
        )
        return loss, gradient + l2_gradient

    squared_norms = np.append(
        term_matrix.column_sums(np.ones(len(target)), power=2), (dense**2).sum(0)
    )
    weights = minimise(objective, squared_norms / 100 + penalties, ITERATIONS)
    term_weights = np.zeros(BUCKETS, np.float32)
    term_weights[term_matrix.is_used] = weights[:n_terms]
    return term_weights, weights[n_terms:]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))
