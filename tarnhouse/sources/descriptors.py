"""Feed descriptors, which define each feed's landing folder and target entity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.sql import quote_literal
from tarnhouse.runtime import collect_bounded, qualify_path
from tarnhouse.sources.listing import Listing, list_files
from tarnhouse.sources.text_files import read_lines
from tarnhouse.tables.lakehouse import schema_name

ENVIRONMENTS = ("dev", "test", "prod")
MAX_FEEDS = 100_000

# Placeholders supported in a descriptor's folder template.
ROOT_PLACEHOLDER = "{{base_dir}}/transient"
ENV_PLACEHOLDER = "{{env}}"

DESCRIPTOR_FIELDS = ("source", "entity", "transient_dir")
_SETTING_PATTERN = r"""\A(\w+):\s+(["']?)(.*?)\2(?:\s+#.*|\s*)\z"""


class DescriptorNotFoundError(LookupError):
    """No descriptor exists for the requested source and entity."""


@dataclass(frozen=True, order=True)
class Feed:
    """A descriptor resolved for one environment. Sort order sets precedence when matching files."""

    env: str
    descriptor_path: str
    source: str
    entity: str
    folder: str

    @property
    def raw_schema(self) -> str:
        return schema_name(self.env, "raw", self.source)


@dataclass(frozen=True)
class FileFeed:
    """A feed's data files: those at any depth under ``folder`` that end in ``suffix``."""

    folder: str
    suffix: str

    def holds_file(self) -> Column:
        """Return a predicate that checks whether ``file_path`` is one of the feed's data files."""
        prefix = quote_literal(f"{self.folder}/")
        suffix = quote_literal(self.suffix)
        return F.expr(
            f"startswith(file_path, {prefix}) AND endswith(file_path, {suffix})"
        )

    def list_files(self, spark: SparkSession, root: str) -> Listing:
        """List the data files, with each ``file_path`` relative to ``root``."""
        listing = list_files(spark, [f"{root}/{self.folder}"])
        relative_path = F.concat(F.lit(f"{self.folder}/"), "file_path")
        files = listing.files.withColumn("file_path", relative_path).where(
            self.holds_file()
        )
        return replace(listing, files=files)


ORDER_EXTRACTS = FileFeed("source/prod/webshop/orders_v1", ".json")
TICKET_EXPORTS = FileFeed("source/prod/helpdesk/tickets_v1", ".csv")
ACCESS_LOGS = FileFeed("source/prod/website/access_v1", ".log")


def read_descriptor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``source/{source}/{entity}.yml`` files under ``folder`` as a descriptor table.

    Each file has one ``key: value`` pair per line. Values may be quoted or unquoted.
    """
    lines = read_lines(FileFeed("source", ".yml").list_files(spark, folder))
    key, quote, raw_value = (
        F.regexp_extract("raw_line", _SETTING_PATTERN, group) for group in (1, 2, 3)
    )
    value = F.when(quote == "'", F.replace(raw_value, F.lit("''"), quote)).otherwise(
        raw_value
    )
    settings = [
        F.max(F.when(key == name, value)).alias(name) for name in DESCRIPTOR_FIELDS
    ]
    return lines.groupBy(F.col("file_path").alias("descriptor_path")).agg(*settings)


def render_templates(
    descriptors: DataFrame,
    transient_root: str,
    environments: Sequence[str] = ENVIRONMENTS,
) -> DataFrame:
    """Return one row per descriptor and ``env``, with the rendered template as ``folder``."""
    template_expr = f"replace(transient_dir, '{ENV_PLACEHOLDER}', env)"
    folder_expr = f"replace({template_expr}, '{ROOT_PLACEHOLDER}', {quote_literal(transient_root)})"
    return descriptors.withColumn(
        "env", F.explode(F.lit(list(environments)))
    ).selectExpr(
        "env",
        "descriptor_path",
        "source",
        "entity",
        f"trim(TRAILING '/' FROM {folder_expr}) AS folder",
    )


def list_feeds(
    descriptors: DataFrame,
    transient_root: str,
    environments: Sequence[str] = ENVIRONMENTS,
) -> list[Feed]:
    spark = descriptors.sparkSession
    rendered = render_templates(descriptors, transient_root.rstrip("/"), environments)
    rows = collect_bounded(rendered, MAX_FEEDS, "feeds")
    if incomplete := sorted({row.descriptor_path for row in rows if not all(row)}):
        raise ValueError(
            f"These descriptors lack one of {DESCRIPTOR_FIELDS}: {incomplete}"
        )
    return sorted(
        Feed(
            row.env,
            row.descriptor_path,
            row.source,
            row.entity,
            qualify_path(spark, row.folder),
        )
        for row in rows
    )


def find_feed(
    descriptors: DataFrame, transient_root: str, env: str, source: str, entity: str
) -> Feed:
    """Look up a feed by descriptor file name. The descriptor's content determines the target."""
    path = f"source/{source}/{entity}.yml"
    matching = descriptors.where(f"descriptor_path = {quote_literal(path)}")
    if feeds := list_feeds(matching, transient_root, [env]):
        return feeds[0]
    raise DescriptorNotFoundError(f"There is no descriptor {path}")
