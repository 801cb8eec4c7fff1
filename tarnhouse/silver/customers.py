"""CRM customer cleaning: validation, correction and standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.dates import parse_date
from tarnhouse.functions.text import clean_email, normalize_street
from tarnhouse.operators.cleaning import (
    apply_fixes,
    failed_rules,
    join_on_normalized_text,
)
from tarnhouse.operators.modelling import union_all
from tarnhouse.silver.current import load_active_customers
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.quarantine import publish_with_quarantine
from tarnhouse.tables.schemas import conform_to_schema

CUSTOMERS_SCHEMA = """
    customer_id bigint, full_name string, email string, city string, country_code string,
    segment string, signup_date date"""

FORMAT_RULES = {
    "email_has_at": "contains(email, '@')",
    "signup_readable": "signup_date IS NOT NULL",
    "signup_coherent": "signup_date <= date(updated_at)",
}


def with_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Resolve the free-text ``country`` to ``country_code`` and ``country_name``."""
    aliases_expr = (
        "concat(array(country_code, country_name), coalesce(aliases, array()))"
    )
    country_lookup = countries.selectExpr(
        "country_code", "country_name", f"explode({aliases_expr}) AS spelling"
    )
    return join_on_normalized_text(df, "country", country_lookup, prefer="country_code")


def clean_customers(
    customers: DataFrame, fixes: DataFrame, countries: DataFrame
) -> DataFrame:
    """Correct and standardise customer records. Invalid values become null; no rows are dropped."""
    corrected = apply_fixes(customers, fixes, ["email", "city", "country", "segment"])
    cleaned_columns = {
        "email": clean_email("email"),
        "signup_date": parse_date("signup_on"),
    }
    return conform_to_schema(
        with_country(corrected, countries).withColumns(cleaned_columns),
        CUSTOMERS_SCHEMA,
    )


def check_formats(changes: DataFrame) -> DataFrame:
    """Add ``failed_rules`` to raw customer rows; it is null for a valid row."""
    parsed = changes.withColumn("signup_date", parse_date("signup_on"))
    return parsed.withColumn("failed_rules", failed_rules(FORMAT_RULES)).drop(
        "signup_date"
    )


def silver_customers(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish one corrected and standardised record per non-deleted customer."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    customers = clean_customers(
        load_active_customers(spark, data_dir),
        load(spark, data_dir, "known_errors"),
        load(spark, data_dir, "countries"),
    )
    return lakehouse.publish("silver.crm.customers", customers)


def validate_formats(
    spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Publish valid raw customer rows, quarantine the rest and return the validation results."""
    lakehouse = lakehouse or Lakehouse.scratch(spark)
    checked = check_formats(load(spark, data_dir, "crm_customers"))
    published = publish_with_quarantine(
        lakehouse,
        "silver.crm.valid_changes",
        accepted=checked.where("failed_rules IS NULL").drop("failed_rules"),
        rejected=checked.where("failed_rules IS NOT NULL"),
    )
    return union_all(published).selectExpr(
        "change_id", "customer_id", "failed_rules IS NULL AS is_valid", "failed_rules"
    )


def correct_known_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the data stewards' fixes to every raw customer row."""
    columns = ["email", "phone", "city", "country", "segment"]
    changes = load(spark, data_dir, "crm_customers").select("change_id", *columns)
    return apply_fixes(changes, load(spark, data_dir, "known_errors"), columns)


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised country and normalised street for each customer change."""
    changes = load(spark, data_dir, "crm_customers").select(
        "change_id", "country", "street"
    )
    return with_country(changes.distinct(), load(spark, data_dir, "countries")).select(
        "change_id",
        "country_code",
        "country_name",
        normalize_street("street").alias("street_norm"),
    )
