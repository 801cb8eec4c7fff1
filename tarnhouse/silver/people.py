"""Entity resolution: standardising, matching and merging CRM and help desk records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.sql import not_null
from tarnhouse.functions.text import (
    clean_email,
    digits_only,
    empty_to_null,
    letters_only,
    trim_lower,
)
from tarnhouse.operators.graph import connected_components, resolve_link_chains
from tarnhouse.operators.modelling import union_tagged
from tarnhouse.operators.similarity import edit_distance_join
from tarnhouse.operators.skew import lookup_join
from tarnhouse.runtime import materialize
from tarnhouse.silver.current import load_active_customers, load_customers, load_orders
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import Lakehouse

RECORD_KEY = ("source_system", "source_id")
MIN_PHONE_DIGITS = 7
MAX_NAME_DISTANCE = 2


def union_person_records(crm: DataFrame, contacts: DataFrame) -> DataFrame:
    """Union CRM rows and help desk contacts into a common schema without standardising values."""
    name_parts = "nullif(trim(given_name), ''), nullif(trim(family_name), '')"
    sources = {
        "crm": crm.selectExpr(
            "customer_id AS source_id",
            "full_name",
            "email",
            "phone",
            "city",
            "segment",
            "updated_at AS recorded_at",
        ),
        "helpdesk": contacts.selectExpr(
            "contact_id AS source_id",
            f"concat_ws(' ', {name_parts}) AS full_name",
            "mail AS email",
            "tel AS phone",
            "postal.city",
            "created_at AS recorded_at",
        ),
    }
    return union_tagged(sources, "source_system")


def standardize_records(records: DataFrame) -> DataFrame:
    """Trim all text, lower-case emails, reduce phones to digits and turn empty text into null."""
    cleaned = {name: F.trim(name) for name in ("full_name", "city", "segment")}
    cleaned |= {"email": trim_lower("email"), "phone": digits_only("phone")}
    return records.withColumns(
        {name: empty_to_null(expr) for name, expr in cleaned.items()}
    )


def merge_by_email(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Build one golden record per valid, non-placeholder email.

    Each field takes the highest-priority non-blank value: CRM over help desk, then most recent.
    """
    placeholders = fixes.where("field_name = 'email'").selectExpr(
        "wrong_value AS email"
    )
    with_email = records.withColumn("email", clean_email("email")).where(
        not_null("email")
    )
    priority = "struct(source_system = 'crm', recorded_at, source_id)"
    survivorship_exprs = [
        f"max_by({c}, if(trim({c}) != '', {priority}, NULL)) AS {c}"
        for c in ("phone", "city")
    ]
    return (
        lookup_join(with_email, placeholders, "email", "left_anti")
        .groupBy("email")
        .agg(
            F.expr("min(if(source_system = 'crm', source_id, NULL)) AS customer_id"),
            F.expr("count_if(source_system = 'crm') AS crm_records"),
            F.expr("count_if(source_system = 'helpdesk') AS helpdesk_records"),
            *map(F.expr, survivorship_exprs),
        )
    )


def cluster_records(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Cluster records by shared email or phone, returning each one's master and cluster size.

    Records sharing a match key link to one hub, so n records need n - 1 edges instead of all pairs.
    """
    records = records.withColumn("node", F.concat_ws(":", *RECORD_KEY))
    match_keys = materialize(_contact_details(records, fixes))
    hubs = match_keys.groupBy("detail").agg(F.expr("min(node) AS dst"))
    edges = lookup_join(match_keys, hubs, "detail", "inner").selectExpr(
        "node AS src", "dst"
    )
    components = connected_components(edges.where("src != dst"))

    nodes = records.select("node", *RECORD_KEY).distinct()
    members = materialize(
        nodes.join(components, "node", "left").selectExpr(
            *RECORD_KEY, "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min(F.struct(*RECORD_KEY)).alias("master"), F.expr("count(*) AS cluster_size")
    )
    return lookup_join(members, clusters, "component", "inner").selectExpr(
        *RECORD_KEY,
        "master.source_system AS master_system",
        "master.source_id AS master_id",
        "cluster_size",
    )


def _contact_details(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return each record's distinct valid emails and phones, excluding known placeholders."""
    unpivoted = records.unpivot("node", ["email", "phone"], "field_name", "value")
    placeholders = fixes.selectExpr("field_name", "wrong_value AS value")
    filtered = lookup_join(
        unpivoted, placeholders, ["field_name", "value"], "left_anti"
    )
    phone = F.when(
        F.length(digits_only("value")) >= MIN_PHONE_DIGITS, digits_only("value")
    )
    match_key = F.when(F.expr("field_name = 'email'"), clean_email("value")).otherwise(
        phone
    )
    return (
        filtered.select("node", match_key.alias("detail"))
        .where(not_null("detail"))
        .distinct()
    )


def match_by_name(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all contact-customer pairs within the maximum name edit distance, blocking on city."""

    def normalize(
        df: DataFrame, id_column: str, name_expr: str, city_expr: str
    ) -> DataFrame:
        exprs = {"name": F.expr(name_expr), "city": F.expr(city_expr)}
        return df.select(
            id_column,
            *[empty_to_null(letters_only(expr)).alias(c) for c, expr in exprs.items()],
        )

    pairs = edit_distance_join(
        normalize(
            contacts,
            "contact_id",
            "concat_ws('', given_name, family_name)",
            "postal.city",
        ),
        normalize(customers, "customer_id", "full_name", "city"),
        block="city",
        text="name",
        max_distance=MAX_NAME_DISTANCE,
    )
    return pairs.selectExpr("contact_id", "customer_id", "distance AS name_distance")


def find_survivors(customers: DataFrame) -> DataFrame:
    """Return each account's merge chain ``outcome``, with a survivor and hop count if resolved."""
    links = customers.selectExpr("customer_id AS node", "merged_into AS target")
    unmerged = customers.where("merged_into IS NULL").select("customer_id")
    survivors = unmerged.selectExpr(
        "customer_id AS target", "customer_id AS survivor_id"
    )
    outcome_expr = "if(ends, if(survivor_id IS NULL, 'dangling', 'resolved'), 'loop')"
    merged = lookup_join(
        resolve_link_chains(links.where(not_null("target"))), survivors, "target"
    ).selectExpr(
        "node AS customer_id",
        f"{outcome_expr} AS outcome",
        "survivor_id",
        "if(survivor_id IS NULL, NULL, int(hops)) AS hops",
    )
    return merged.union(
        unmerged.selectExpr("customer_id", "'resolved'", "customer_id", "0")
    )


def with_survivor_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the total order count across all accounts with the same ``survivor_id``."""
    order_counts = orders.groupBy("customer_id").count()
    totals = (
        accounts.join(order_counts, "customer_id")
        .groupBy("survivor_id")
        .agg(F.expr("sum(count) AS orders"))
    )
    count_expr = "if(survivor_id IS NULL, NULL, coalesce(orders, 0)) AS survivor_orders"
    return lookup_join(accounts, totals, "survivor_id").selectExpr(
        *accounts.columns, count_expr
    )


def integrate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM customers and help desk contacts in one standardised schema."""
    contacts = load(spark, data_dir, "helpdesk_contacts")
    return standardize_records(
        union_person_records(load_active_customers(spark, data_dir), contacts)
    )


def golden_customer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge records that share an email into a single golden record."""
    contacts = load(spark, data_dir, "helpdesk_contacts")
    records = union_person_records(load_active_customers(spark, data_dir), contacts)
    return merge_by_email(records, load(spark, data_dir, "known_errors"))


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish the table that maps every account and contact to its cluster's master record."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    contacts = load(spark, data_dir, "helpdesk_contacts")
    records = union_person_records(load(spark, data_dir, "crm_customers"), contacts)
    clusters = cluster_records(records, load(spark, data_dir, "known_errors"))
    return lakehouse.publish("silver.people.identities", clusters)


def fuzzy_contact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match help desk contacts to CRM customers by name, allowing for typos."""
    contacts = load(spark, data_dir, "helpdesk_contacts")
    return match_by_name(contacts, load_customers(spark, data_dir))


def resolve_merged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to its surviving customer and add their combined order count."""
    customers = materialize(
        load_customers(spark, data_dir).select("customer_id", "merged_into")
    )
    accounts = materialize(find_survivors(customers))
    return with_survivor_orders(accounts, load_orders(spark, data_dir))
