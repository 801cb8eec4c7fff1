"""Corpus table schemas, plus the text cleaning, word pattern and sampling shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# ASCII whitespace in regex character class syntax. A word is a run of any other characters.
SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"

_HASH_RANGE = 2**62


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``{data_dir}/{table_name}.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def clean_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def sample_ids(df: DataFrame, max_ids: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_ids`` distinct, non-null ``doc_id`` values.

    For model fitting only. Most ids are filtered out in the scan, so the final sort stays small.
    """
    ids = df.select("doc_id").where("doc_id IS NOT NULL")
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE))
    fraction = min(1.0, 2 * max_ids / max(ids.count(), 1))
    return (
        ids.where(id_hash <= int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(id_hash)
        .limit(max_ids)
    )
