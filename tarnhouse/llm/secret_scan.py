"""Detect leaked credentials with a high-recall regex and a random forest to filter false positives.

Hashes, identifiers, placeholders and long words all look like secrets to a regex. The forest is
trained on manually labelled findings, using a candidate's length, character transitions, dictionary
coverage, path and neighbouring words as features. Its trees are embedded as a constant array and
traversed by a column expression, so a scan is pure Spark SQL and shuffles only the candidates.

Null or empty text has no findings, text is never truncated, and empty input produces empty output.
Null paths are treated as empty and null ids are passed through. Findings are deduplicated across
rows with the same id, path and text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.sql import prevent_inlining
from tarnhouse.runtime import materialize

MAX_TRAINING_ROWS = 50_000
CONTEXT_CHARS = 48

# A candidate is a value of 8 or more characters after = or :, or any token of 16 or more.
_ASSIGNMENT = r"""[=:] ?["']?"""
CANDIDATE = (
    rf"""{_ASSIGNMENT}(?!/)[^\s"'=:@,;&<>()]{{8,}}+=?=?|[A-Za-z0-9_+/-]{{16,}}+=?=?"""
)

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account action admin all and api app application array auth base buffer build cache call
    change check class client code com config connection content context controller count create
    data database date default delete dev document dummy element enable error event example
    exception factory fake field file filter find for format from function get group handler header
    here host http image index info input insert instance internal item key label length list load
    local log login main manager map max message method min model module name new node not null
    number object option order output page param parser pass password path placeholder private
    process property provider public query read redacted replace request resource response result
    sample secret server service session set setting size source start state status store stream
    string system table target test text the this time token type update url user util value
    version view with word write xxx your
"""
# Path categories, and context keywords that indicate whether a candidate is a credential.
PATH_KINDS = {
    "sample_path": r"\b(tests?|specs?|fixtures?|examples?|samples?|docs?|readme)\b",
    "generated_path": r"\b(lock|sum|min|map|svg|vendor|node_modules|dist)\b",
    "settings_path": r"\b(env|config|settings|secrets?|credentials|ya?ml|ini|properties)\b",
}
SECRET_KEYWORD_PATTERN = "key|token|secret|passw|pwd|credential|bearer|auth"
NON_SECRET_KEYWORD_PATTERN = (
    r"\b(sha\d*|md5|hash|digest|checksum|commit|revision|etag|[ug]uid|id|example)\b"
)

_NODES = (
    "array<struct<feature: int, threshold: double, low: int, high: int, share: double>>"
)


@dataclass(frozen=True)
class Forest:
    """A random forest stored as a flat list of ``nodes`` that reference each other by index.

    A node branches to ``low`` if its ``feature`` is at most its ``threshold``, otherwise to
    ``high``. A leaf points to itself, and its ``share`` is the fraction of its training samples
    that are true secrets.
    """

    nodes: list[dict]
    roots: list[int]
    depth: int

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a ``probability`` column to ``candidates`` with the mean prediction of the trees."""
        feature_values = F.col("_features")

        def predict_probability(nodes: Column) -> Column:
            def next_node(index: Column, _: Column) -> Column:
                is_low = (
                    feature_values[nodes[index]["feature"]] <= nodes[index]["threshold"]
                )
                return F.when(is_low, nodes[index]["low"]).otherwise(
                    nodes[index]["high"]
                )

            def add_tree_prediction(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + nodes[F.reduce(F.lit([0] * self.depth), root, next_node)]["share"]
                )

            return F.reduce(F.lit(self.roots), F.lit(0.0), add_tree_prediction) / len(
                self.roots
            )

        # Wrap the nodes in a single-element array so they appear only once in the query plan.
        nodes_literal = F.array(F.from_json(F.lit(json.dumps(self.nodes)), _NODES))
        return (
            candidates.withColumn("_features", prevent_inlining(_feature_array()))
            .withColumn(
                "probability",
                prevent_inlining(F.transform(nodes_literal, predict_probability)[0]),
            )
            .drop("_features")
        )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidates from ``docs`` (``doc_id``, ``path``, ``text``) for scoring or labelling.

    Each row has the ``candidate``, its ``start`` and ``end`` offsets in code points, and the
    context immediately ``before`` and ``after`` it on the same line.
    """
    # Matches and the gaps between them cover the text, so a running sum of lengths gives offsets.
    matches = (
        docs.select(
            "doc_id",
            "path",
            "text",
            prevent_inlining(F.regexp_extract_all("text", F.lit(CANDIDATE), 0)).alias(
                "matches"
            ),
        )
        .where("size(matches) > 0")
        .select(
            "doc_id",
            "path",
            "matches",
            F.xxhash64("text").alias("text_hash"),
            prevent_inlining(F.split("text", CANDIDATE)).alias("gaps"),
        )
        .selectExpr(
            "doc_id",
            "path",
            "text_hash",
            "posexplode(transform(matches, (m, n) -> "
            "struct(m AS match, gaps[n] AS gap, gaps[n + 1] AS next))) AS (n, piece)",
        )
    )
    assignment_prefix = F.regexp_extract("piece.match", f"^(?:{_ASSIGNMENT})?", 0)
    before = F.concat(F.right("piece.gap", F.lit(CONTEXT_CHARS)), assignment_prefix)
    candidates = matches.select(
        "doc_id",
        "path",
        "text_hash",
        "n",
        F.substr("piece.match", F.length(assignment_prefix) + 1).alias("candidate"),
        F.substring_index(before, "\n", -1).alias("before"),
        F.substring_index(F.left("piece.next", F.lit(CONTEXT_CHARS)), "\n", 1).alias(
            "after"
        ),
        (F.length("piece.gap") + F.length("piece.match")).alias("advance"),
    )
    partition_cols = ["doc_id", "path", "text_hash"]
    end = F.sum("advance").over(Window.partitionBy(*partition_cols).orderBy("n"))
    return (
        candidates.repartition(*partition_cols)
        .distinct()
        .select(
            "doc_id",
            "path",
            (end - F.length("candidate")).alias("start"),
            end.alias("end"),
            "before",
            "candidate",
            "after",
        )
    )


def train_forest(
    findings: DataFrame,
    trees: int = 30,
    max_depth: int = 8,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> Forest:
    """Fit a random forest on at most ``max_training_rows`` labelled findings, sampled by hash.

    ``findings`` are rows from :func:`find_candidates` with a boolean ``is_secret`` label. Rows with
    a null label or candidate are ignored. If no rows remain, the forest scores every candidate 1.0.
    """
    labelled = findings.where("is_secret IS NOT NULL AND candidate IS NOT NULL")
    columns = ["path", "before", "candidate", "after", "is_secret"]
    sample = (
        labelled.select(*columns).orderBy(F.xxhash64(*columns)).limit(max_training_rows)
    )
    training_data = materialize(
        sample.select(
            _feature_array().alias("features"), F.expr("double(is_secret) AS label")
        )
    )
    if training_data.isEmpty():
        return Forest([_leaf(0, 1.0)], [0], max_depth)

    # With 0/1 labels, variance is equivalent to Gini impurity and a leaf's mean is its secret rate.
    regressor = RandomForestRegressor(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=seed
    )
    model = regressor.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    nodes: list[dict] = []
    roots = [
        _add_node(nodes, iter(tree.toDebugString.splitlines()[1:]))
        for tree in model.trees
    ]
    return Forest(nodes, roots, max_depth)


def scan_for_secrets(
    docs: DataFrame, forest: Forest, min_probability: float = 0.5
) -> DataFrame:
    """Return every candidate with its location, ``probability`` and ``is_secret`` flag.

    Candidates are redacted to their first four characters so the report does not leak secrets.
    """
    return forest.score(find_candidates(docs)).select(
        "doc_id",
        "path",
        "start",
        "end",
        F.left("candidate", F.lit(4)).alias("prefix"),
        "probability",
        (F.col("probability") >= min_probability).alias("is_secret"),
    )


def features() -> dict[str, Column]:
    """Return the feature expressions for a candidate, keyed by feature name."""
    candidate = F.col("candidate")
    path, before, after = (
        F.lower(F.ifnull(c, F.lit(""))) for c in ("path", "before", "after")
    )
    before_words = F.translate(before, "_", " ")

    def match_rate(pattern: str) -> Column:
        return F.try_divide(
            F.regexp_count(candidate, F.lit(pattern)), F.length(candidate)
        )

    def coverage(pattern: str) -> Column:
        unmatched_chars = F.length(F.regexp_replace(F.lower(candidate), pattern, ""))
        return 1 - F.try_divide(unmatched_chars, F.length(candidate))

    return {
        "length": F.length(candidate),
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "letter_digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "vowel_changes": match_rate(
            "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": coverage("[0-9]+"),
        "hex_digits": coverage("[0-9a-f]+"),
        "separators": coverage("[^a-z0-9]+"),
        "dictionary": coverage(
            "|".join(sorted(DICTIONARY.split(), key=len, reverse=True))
        ),
        **{name: path.rlike(pattern) for name, pattern in PATH_KINDS.items()},
        "assigned": before.rlike(f"{_ASSIGNMENT}$"),
        "named_as_secret": before.rlike(rf"({SECRET_KEYWORD_PATTERN})\w*\W*$"),
        "named_as_harmless": before_words.rlike(rf"{NON_SECRET_KEYWORD_PATTERN}\W*$"),
        "secret_words_near": F.regexp_count(
            F.concat_ws(" ", before, after), F.lit(SECRET_KEYWORD_PATTERN)
        ),
        "harmless_words_near": F.concat_ws(" ", before_words, after).rlike(
            NON_SECRET_KEYWORD_PATTERN
        ),
    }


def _feature_array() -> Column:
    return F.array(
        *[F.ifnull(value.cast("double"), F.lit(0.0)) for value in features().values()]
    )


def _add_node(nodes: list[dict], lines: Iterator[str]) -> int:
    """Append the next subtree of an MLlib debug string in post-order and return its root index."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        nodes.append(_leaf(len(nodes), float(line.removeprefix("Predict: "))))
    else:
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        low = _add_node(nodes, lines)
        _ = next(lines)
        high = _add_node(nodes, lines)
        nodes.append(
            {
                "feature": int(feature),
                "threshold": float(threshold),
                "low": low,
                "high": high,
            }
        )
    return len(nodes) - 1


def _leaf(index: int, probability: float) -> dict:
    return {
        "feature": 0,
        "threshold": 0.0,
        "low": index,
        "high": index,
        "share": probability,
    }
