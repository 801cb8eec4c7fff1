"""Anomaly detection that compares daily loads with their feed's history before they reach silver."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.bronze.archive import TICKET_HEADERS, build_column_name_mapping
from tarnhouse.functions.dates import parse_date
from tarnhouse.operators.cleaning import failed_rules, first_violation
from tarnhouse.operators.modelling import union_all
from tarnhouse.runtime import run_concurrently, materialize_with_metrics
from tarnhouse.silver.order_extracts import parse_extracts
from tarnhouse.silver.tickets import TICKET_REJECT_RULES
from tarnhouse.silver.website import check_events, parse_access_lines
from tarnhouse.sources.datasets import load
from tarnhouse.sources.text_files import split_stored_csv, split_stored_files

HISTORY_DAYS = 56
# A load is scored only once this many prior loads have a baseline of their own.
MIN_HISTORY = 10
# Robust z-score above which a load is anomalous.
ANOMALY_THRESHOLD = 4.0
# Converts a median absolute deviation to a standard deviation, assuming normal noise.
MAD_TO_SIGMA = 1.4826

_MONITORED_COLUMNS = ("feed", "arrived_at", "happened_at", "is_bad")


@dataclass(frozen=True)
class LoadMetric:
    """A metric monitored for each daily load.

    ``scale`` is a SQL template for a variance-stabilizing transform that gives random noise a
    standard deviation of about 1, so a low-variance history does not inflate small fluctuations.
    """

    column: str
    scale: str
    follows_weekday: bool = False
    low_is_unusual: bool = False


LOAD_METRICS = {
    "volume": LoadMetric(
        "row_count", "2 * sqrt({})", follows_weekday=True, low_is_unusual=True
    ),
    "delay": LoadMetric(
        "delay_minutes", "least(sqrt(row_count) / 4, 3) * log1p(greatest({}, 0))"
    ),
    "bad_rows": LoadMetric("bad_share", "2 * sqrt(row_count) * asin(sqrt({}))"),
}


def daily_loads(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute daily metrics per ``feed`` from ``arrived_at``, ``happened_at`` and ``is_bad``.

    Includes every day from a feed's first load through ``as_of``, which defaults to the latest
    load of any feed in ``rows``. Outages and permanently stopped feeds appear as zero row counts.
    """
    delay_expr = "bigint(arrived_at - happened_at) / 60"
    loads, metrics = materialize_with_metrics(
        rows.groupBy("feed", F.expr("date(arrived_at) AS load_date")).agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"percentile_approx({delay_expr}, 0.5, 1000) AS delay_minutes"),
            F.expr("avg(int(is_bad)) AS bad_share"),
        ),
        last="max(load_date)",
    )
    end_date = F.greatest(
        F.max("load_date"), F.lit(as_of or metrics["last"]).cast("date")
    )
    date_ranges = loads.groupBy("feed").agg(
        F.sequence(F.min("load_date"), end_date).alias("days")
    )
    date_spine = date_ranges.selectExpr("feed", "explode(days) AS load_date")
    return date_spine.join(loads, ["feed", "load_date"], "left").fillna(
        0, ["row_count"]
    )


def flag_anomalies(loads: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each daily load against the preceding eight weeks and list its anomalous metrics.

    Scores use the median and the median absolute deviation, so one outlier does not mask the
    next. Only prior loads are used, so later loads never change a result. The windows operate on
    one row per feed and day.
    """
    history_window = (
        Window.partitionBy("feed").orderBy("load_date").rowsBetween(-HISTORY_DAYS, -1)
    )
    weekday_window = Window.partitionBy("feed", F.weekday("load_date")).orderBy(
        "load_date"
    )
    weekday_history_window = weekday_window.rowsBetween(-(HISTORY_DAYS // 7), -1)

    baselines = {}
    deviations = {}
    scores = {}
    threshold_rules = {}
    for name, metric in LOAD_METRICS.items():
        baseline_col = f"usual_{metric.column}"
        score_col = f"{name}_score"
        baseline_window = (
            weekday_history_window if metric.follows_weekday else history_window
        )
        baselines[baseline_col] = F.percentile(metric.column, 0.5).over(baseline_window)
        deviation = f"{metric.scale.format(metric.column)} - {metric.scale.format(baseline_col)}"
        deviations[score_col] = F.expr(
            f"nvl2({metric.column} + {baseline_col}, {deviation}, NULL)"
        )
        sigma = F.greatest(
            F.percentile(F.abs(score_col), 0.5).over(history_window) * MAD_TO_SIGMA,
            F.lit(1),
        )
        scores[score_col] = F.when(
            F.count(score_col).over(history_window) >= MIN_HISTORY,
            F.col(score_col) / sigma,
        )
        score_expr = f"abs({score_col})" if metric.low_is_unusual else score_col
        threshold_rules[name] = f"coalesce({score_expr}, 0) <= {threshold}"

    scored = loads.withColumns(baselines).withColumns(deviations).withColumns(scores)
    flagged = scored.withColumn("unusual", failed_rules(threshold_rules))
    return flagged.selectExpr("*", "unusual IS NOT NULL AS is_anomaly")


def extract_monitored_rows(files: DataFrame) -> DataFrame:
    """Extract monitoring rows from pending files.

    Order extracts, access logs and ticket exports are validated per record with the silver rules.
    Any other file yields one row, marked bad if the file is empty. The feed name is the directory
    ``source/env/source/entity``, or the parent directory for files outside that layout.
    """
    feed_expr = r"regexp_extract(file_path, r'\A((?:[^/]*/){0,3}[^/]*)/') AS feed"
    entity_suffix_pattern = r"(?s)\A(?:[^/]*/){3}([^/]*)_v\d+/.*(\.\w+)\z"
    kind_expr = f"regexp_replace(file_path, r'{entity_suffix_pattern}', '$1$2') AS kind"
    files = files.selectExpr(feed_expr, kind_expr, "modified_at", "file_bytes")
    known_kinds = ("orders.json", "access.log", "tickets.csv")
    orders, logs, tickets = (files.where(F.col("kind") == name) for name in known_kinds)
    extracts = parse_extracts(
        split_stored_files(orders, "file_bytes"), ["order_id", "revision"]
    )
    validated_dfs = [
        extracts.selectExpr(
            "feed",
            "modified_at",
            "if(revision = 1, ordered_at, NULL)",
            "reject_reason IS NOT NULL",
        ),
        parse_access_lines(split_stored_files(logs, "file_bytes")).selectExpr(
            "feed", "modified_at", "requested_at", "requested_at IS NULL"
        ),
        split_stored_csv(
            tickets, "file_bytes", build_column_name_mapping(TICKET_HEADERS)
        ).select(
            "feed",
            "modified_at",
            parse_date("opened_on").cast("timestamp_ntz"),
            first_violation(TICKET_REJECT_RULES).isNotNull(),
        ),
        files.where(~F.col("kind").isin(*known_kinds)).selectExpr(
            "feed", "modified_at", "NULL", "length(file_bytes) = 0"
        ),
    ]
    return union_all(rows.toDF(*_MONITORED_COLUMNS) for rows in validated_dfs)


def detect_load_anomalies(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Detect anomalies in the volume, delay and bad row rate of each feed's daily loads.

    The feeds are the website, the shop, each partner and each directory of pending files. Without
    ``as_of``, a feed is expected to deliver through the latest load of any feed in the same table.
    """
    source_dfs = [
        extract_monitored_rows(load(spark, data_dir, "landing_files")),
        check_events(load(spark, data_dir, "web_events")).selectExpr(
            "'web_events'", "received_at", "event_time", "reject_reason IS NOT NULL"
        ),
        load(spark, data_dir, "shop_orders").selectExpr(
            "'shop_orders'",
            "extracted_at",
            "if(revision = 1, ordered_at, NULL)",
            "ordered_at IS NULL OR total_amount IS NULL",
        ),
        load(spark, data_dir, "partner_messages").selectExpr(
            "'partner/' || partner_id",
            "received_at",
            "if(sent_at <= received_at, sent_at, NULL)",
            "sent_at IS NULL OR sent_at > received_at",
        ),
    ]
    jobs = [
        partial(daily_loads, rows.toDF(*_MONITORED_COLUMNS), as_of)
        for rows in source_dfs
    ]
    return flag_anomalies(union_all(run_concurrently(spark, *jobs)))
