"""Record linkage from help desk contacts to CRM customers, trained on agent-confirmed matches.

Uses the Fellegi-Sunter model ("A theory for record linkage", 1969): each field of a candidate
pair is assigned an agreement level, and each level has a learned match weight.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.sql import not_null
from tarnhouse.functions.text import (
    digits_only,
    empty_to_null,
    normalize_text,
    letters_only,
    normalize_street,
    trim_lower,
)
from tarnhouse.learning.evaluation import (
    NUM_FOLDS,
    EvaluationResult,
    assign_fold,
    score_accuracy,
)
from tarnhouse.operators.dedup import latest_by_key, top_by_key
from tarnhouse.operators.similarity import edit_distance_join
from tarnhouse.operators.skew import HotKeys, fits_one_task, lookup_join
from tarnhouse.runtime import input_bytes, materialize
from tarnhouse.sources.datasets import load

logger = logging.getLogger(__name__)

FIELDS = ("name", "email", "phone", "street", "city")
# Minimum match score required to link a contact to its best candidate.
MIN_SCORE = 0.2
# Keys shared by more customers (e.g. a city or placeholder) are too common to block on alone.
MAX_CUSTOMERS_PER_BLOCKING_KEY = 20
MAX_NAME_EDIT_DISTANCE = 2
# Each profile explodes into up to 31 blocking keys, which a task should be able to sort in memory.
PROFILE_BYTES_PER_TASK = 4 * 1024 * 1024

# Agreement levels for a field comparison.
MISSING, DIFFERENT, PARTLY, NEARLY, EQUAL = DEGREES = range(5)

_FIELD_SETS = [
    fields for size in range(len(FIELDS)) for fields in combinations(FIELDS, size + 1)
]


def link_contacts(contacts: DataFrame, customer_changes: DataFrame) -> EvaluationResult:
    """Predict each contact's customer using weights trained on confirmed matches in other folds."""
    contact_records = contacts.selectExpr(
        "contact_id",
        "confirmed_customer_id",
        "concat_ws(' ', given_name, family_name) AS name",
        "mail AS email",
        "tel AS phone",
        "postal.street",
        "postal.city",
    )
    customer_versions = customer_changes.selectExpr(
        "customer_id", "full_name AS name", *FIELDS[1:]
    )
    contact_records = materialize(
        _normalize_fields(contact_records).select("*", assign_fold("contact_id"))
    )
    # A profile is one distinct historical version of a customer record.
    profiles = materialize(
        _normalize_fields(customer_versions)
        .distinct()
        .selectExpr("*", "xxhash64(*) AS profile")
    )
    pairs = materialize(
        _build_comparison_vectors(
            contact_records,
            profiles,
            materialize(_generate_candidate_pairs(contact_records, profiles)),
        )
    )

    scored_pairs = pairs.withColumn("match_score", _estimate_match_probability(pairs))
    best_matches = latest_by_key(
        scored_pairs, ["contact_id"], ["match_score", "profile"]
    )
    links = best_matches.where(f"match_score >= {MIN_SCORE}").selectExpr(
        "contact_id", "customer_id AS predicted_customer_id", "match_score"
    )
    predictions = contact_records.select("contact_id", "confirmed_customer_id").join(
        links, "contact_id", "left"
    )
    return score_accuracy(predictions, "confirmed_customer_id", "predicted_customer_id")


def _normalize_fields(df: DataFrame) -> DataFrame:
    """Normalize the match fields, sorting name tokens to handle swapped given and family names."""
    name_tokens = F.regexp_extract_all(
        F.regexp_replace(normalize_text("name"), "['’]", ""), F.lit(r"\p{L}+"), 0
    )
    normalized_cols = {
        "name": F.concat_ws(" ", F.sort_array(name_tokens)),
        "email": trim_lower("email"),
        "phone": digits_only("phone"),
        "street": normalize_street(normalize_text("street")),
        "city": letters_only("city"),
    }
    return df.withColumns(
        {name: empty_to_null(col) for name, col in normalized_cols.items()}
    )


def _generate_candidate_pairs(contacts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair each contact with every customer that shares a selective blocking key.

    A blocking key (``clue``) is the hash of a set of field values. Overly frequent keys are
    skipped in favour of compound keys with more fields. So that name typos do not break those
    keys, each contact is also tried with the customer names in its oversized blocks that are
    within ``MAX_NAME_EDIT_DISTANCE`` of its own.
    """
    single_field_sets = [(field,) for field in FIELDS[1:]]
    is_frequent = F.col("customers") > MAX_CUSTOMERS_PER_BLOCKING_KEY
    frequent_keys = materialize(
        _build_blocking_index(profiles, single_field_sets)
        .where(is_frequent)
        .select("clue")
        .distinct()
    )
    block_contacts, block_profiles = (
        lookup_join(
            _explode_blocking_keys(df, single_field_sets),
            frequent_keys,
            "clue",
            "left_semi",
        )
        for df in (contacts, profiles)
    )
    similar_names = edit_distance_join(
        materialize(block_contacts.select("contact_id", "clue", "name")),
        materialize(
            block_profiles.selectExpr("clue", "name", "name AS spelling").distinct()
        ),
        "clue",
        "name",
        MAX_NAME_EDIT_DISTANCE,
    )
    name_variants = similar_names.where("distance > 0").selectExpr(
        "contact_id", "spelling AS name"
    )
    contact_variants = contacts.drop("name").join(
        materialize(name_variants.distinct()), "contact_id"
    )

    name_field_sets = [fields for fields in _FIELD_SETS if "name" in fields]
    contact_keys = _explode_blocking_keys(contacts, _FIELD_SETS).unionByName(
        _explode_blocking_keys(materialize(contact_variants), name_field_sets)
    )
    parallelism = profiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, input_bytes(profiles) // PROFILE_BYTES_PER_TASK)
    blocking_index = _build_blocking_index(
        profiles.repartition(num_partitions, "profile"), _FIELD_SETS
    )
    return (
        _join_blocking_index(
            contact_keys.select("contact_id", "clue"),
            blocking_index.where(~is_frequent),
        )
        .groupBy("contact_id", "profile")
        .agg(F.expr("max(customers = 1) AS is_only"))
    )


def _build_blocking_index(
    profiles: DataFrame, field_sets: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Return one ``profile`` per blocking key and customer, with the key's customer count.

    The ``customers`` count is capped at ``MAX_CUSTOMERS_PER_BLOCKING_KEY + 1``.
    """
    ranked = top_by_key(
        _explode_blocking_keys(profiles, field_sets).select(
            "clue", "customer_id", "profile"
        ),
        ["clue"],
        ["customer_id"],
        MAX_CUSTOMERS_PER_BLOCKING_KEY + 1,
        "holder_no",
        with_ties=True,
    )
    customer_window = "PARTITION BY clue ORDER BY customer_id RANGE CURRENT ROW"
    with_counts = ranked.selectExpr(
        "*",
        "max(holder_no) OVER (PARTITION BY clue) AS customers",
        f"min(profile) OVER ({customer_window}) AS first_profile",
    )
    return with_counts.where("profile = first_profile").select(
        "clue", "profile", "customers"
    )


def _join_blocking_index(
    contact_keys: DataFrame, blocking_index: DataFrame
) -> DataFrame:
    """Join on the blocking key. Hot keys are joined separately, as salting reshuffles the index."""
    hot_keys = HotKeys(contact_keys, "clue")
    is_hot = None if fits_one_task(contact_keys) else hot_keys.condition("clue")
    # The optimizer greatly underestimates both sides, so force a sort-merge join over a broadcast.
    blocking_index = blocking_index.hint("merge")
    if is_hot is None:
        return contact_keys.join(blocking_index, "clue")
    hot_matches = lookup_join(
        contact_keys.where(is_hot),
        blocking_index.where(is_hot),
        "clue",
        "inner",
        hot_keys=hot_keys,
    )
    return (
        contact_keys.where(~is_hot)
        .join(blocking_index, "clue")
        .unionByName(hot_matches)
    )


def _explode_blocking_keys(
    df: DataFrame, field_sets: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Explode each row into one hashed blocking key (``clue``) per field set with no nulls."""
    key_exprs = [
        f"if({not_null(*fields)}, xxhash64('{'+'.join(fields)}', {', '.join(fields)}), NULL)"
        for fields in field_sets
    ]
    exploded = df.selectExpr("*", f"explode(array({', '.join(key_exprs)})) AS clue")
    return exploded.where(not_null("clue"))


def _build_comparison_vectors(
    contacts: DataFrame, profiles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute per-field agreement levels (``degrees``) for each candidate pair.

    The last element indicates whether the pair shares a blocking key unique to that customer.
    """
    crm_profiles = profiles.selectExpr(
        "profile", "customer_id", f"struct({', '.join(FIELDS)}) AS crm"
    )
    level_exprs = [f"""CASE WHEN {field} IS NULL OR crm.{field} IS NULL THEN {MISSING}
                 WHEN {field} = crm.{field} THEN {EQUAL}
                 WHEN levenshtein({field}, crm.{field}, 2) >= 0 THEN {NEARLY}
                 WHEN arrays_overlap(split({field}, ' '), split(crm.{field}, ' ')) THEN {PARTLY}
                 ELSE {DIFFERENT} END""" for field in FIELDS]
    level_exprs.append(f"if(is_only, {EQUAL}, {DIFFERENT})")
    pairs = lookup_join(
        candidates.join(contacts, "contact_id"), crm_profiles, "profile", "inner"
    )
    return pairs.selectExpr(
        "contact_id",
        "fold",
        "profile",
        "customer_id",
        "customer_id = confirmed_customer_id AS is_match",
        f"array({', '.join(level_exprs)}) AS degrees",
    )


def _estimate_match_probability(pairs: DataFrame) -> Column:
    """Estimate each pair's match probability from the labelled pairs in the other folds."""
    labelled = pairs.where("is_match IS NOT NULL")
    comparisons = labelled.selectExpr(
        "fold", "is_match", "posexplode(degrees) AS (field, degree)"
    )
    # Collects a few hundred rows at most: one per fold, label, field and agreement level.
    level_counts = (
        comparisons.groupBy("fold", "is_match", "field", "degree").count().collect()
    )
    cases = []
    for test_fold in range(NUM_FOLDS):
        counts = Counter()
        for fold, is_match, field, level, count in level_counts:
            counts[is_match, field, level] += count if fold != test_fold else 0
        cases.append(f"WHEN {test_fold} THEN {_log_odds(counts)}")
    return F.expr(f"1 / (1 + exp(-CASE fold {' '.join(cases)} END))")


def _log_odds(counts: Counter) -> str:
    """Build SQL for the prior log odds plus each field's match weight, with Laplace smoothing."""

    def smoothed_total(is_match: bool) -> int:
        return sum(counts[is_match, 0, level] + 1 for level in DEGREES)

    def match_weight(field: int, level: int) -> float:
        likelihoods = [
            (counts[m, field, level] + 1) / smoothed_total(m) for m in (True, False)
        ]
        return math.log(likelihoods[0] / likelihoods[1])

    terms = [
        f"array({', '.join(f'{match_weight(field, level)}D' for level in DEGREES)})[degrees[{field}]]"
        for field in range(len(FIELDS) + 1)
    ]
    return " + ".join(
        [f"{math.log(smoothed_total(True) / smoothed_total(False))}D", *terms]
    )


def learn_contact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the matching customer for each contact and log the cross-validated accuracy."""
    contacts = load(spark, data_dir, "helpdesk_contacts")
    result = link_contacts(contacts, load(spark, data_dir, "crm_customers"))
    logger.info("Contact links, held out: %s", result.quality)
    return result.predictions
