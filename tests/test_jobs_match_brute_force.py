"""Test exact jobs that are hard to express in SQL against plain Python, and check sketch error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tarnhouse.bronze.archive import bronze_replay
from tarnhouse.gold.marketing import approx_campaign_reach
from tarnhouse.gold.sales import approx_basket_quantiles
from tarnhouse.quality.profile import (
    EVENT_COLUMNS,
    approx_column_profile,
    profile_columns,
)
from tarnhouse.silver.orders import normalize_entities
from tarnhouse.silver.people import customer_identity_clusters
from tarnhouse.sources.descriptors import ORDER_EXTRACTS
from tests import brute_force
from tests.brute_force import (
    feed_lines,
    parse_integer,
    parse_json_object,
    value_if_type,
)
from tests.support import to_multiset, read_rows


def get_latest_orders(data_dir):
    revisions = sorted(
        read_rows(data_dir, "shop_orders"), key=lambda row: row["revision"]
    )
    return {row["order_id"]: row for row in revisions}.values()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_replay_recovers_coupons_and_gifts(spark, shop_dir):
    expected = []
    for path, _, line_no, line in feed_lines(shop_dir, ORDER_EXTRACTS):
        if (order := parse_json_object(line)) is not None:
            coupon = value_if_type(order.get("coupon"), dict) or {}
            percent = coupon.get("percent")
            if isinstance(percent, str) and re.fullmatch("[0-9]+%", percent):
                percent = int(percent[:-1])
            coupon_fields = (
                value_if_type(coupon.get("code"), str),
                parse_integer(percent, 32),
            )
            is_gift = value_if_type(order.get("gift"), bool)
            expected.append(
                (
                    path,
                    line_no,
                    parse_integer(order.get("order_id")),
                    *coupon_fields,
                    is_gift,
                )
            )
    assert to_multiset(bronze_replay(spark, shop_dir)) == to_multiset(expected)


def test_joining_normalized_tables_reconstructs_denormalized_orders(spark, shop_dir):
    expected = []
    for order in get_latest_orders(shop_dir):
        buyer = (order["customer_id"], order["customer_name"], order["customer_email"])
        for line_no, line in list(enumerate(order["order_lines"] or [], 1)) or [
            (0, None)
        ]:
            fields = line.values() if line else (None, None, None)
            expected.append((order["order_id"], line_no, *buyer, *fields))
    joined_df = normalize_entities(spark, shop_dir)
    assert to_multiset(joined_df.drop("buyer_key")) == to_multiset(expected)

    buyers = set(
        to_multiset(
            joined_df.select(
                "buyer_key", "customer_id", "customer_name", "customer_email"
            )
        )
    )
    assert (
        len(buyers)
        == len({row[0] for row in buyers} - {None})
        == len({row[1:] for row in buyers})
    )


def test_identity_clusters_match_connected_components(spark, shop_dir):
    known_errors = read_rows(shop_dir, "known_errors")
    placeholders = {
        (error["field_name"], error["wrong_value"]) for error in known_errors
    }
    records = [
        (("crm", row["customer_id"]), row["email"], row["phone"])
        for row in read_rows(shop_dir, "crm_customers")
    ] + [
        (("helpdesk", row["contact_id"]), row["mail"], row["tel"])
        for row in read_rows(shop_dir, "helpdesk_contacts")
    ]
    first_record_by_key, edges = {}, []
    for record, email, phone in records:
        digits = re.sub("[^0-9]", "", phone or "")
        if "@" in (email or "") and ("email", email) not in placeholders:
            edges.append(
                (
                    record,
                    first_record_by_key.setdefault(email.strip(" ").lower(), record),
                )
            )
        if len(digits) >= 7 and ("phone", phone) not in placeholders:
            edges.append((record, first_record_by_key.setdefault(digits, record)))
    clusters = brute_force.find_components([record for record, *_ in records], edges)
    expected = [
        (*record, *min(cluster), len(cluster))
        for cluster in clusters
        for record in cluster
    ]
    assert to_multiset(customer_identity_clusters(spark, shop_dir)) == to_multiset(
        expected
    )


def test_approx_reach_is_close_to_exact_distinct_count(spark, shop_dir):
    days = defaultdict(set)
    visitors = defaultdict(set)
    for event in read_rows(shop_dir, "web_events"):
        if None not in (event["campaign_id"], event["visitor_id"], event["event_time"]):
            for period in (f"{event['event_time']:%Y-%m}", "all"):
                days[event["campaign_id"], period].add(event["event_time"].date())
                visitors[event["campaign_id"], period].add(event["visitor_id"])
    reach = approx_campaign_reach(spark, shop_dir).collect()
    assert to_multiset(row[:3] for row in reach) == to_multiset(
        (*key, len(dates)) for key, dates in days.items()
    )
    assert all(is_close(row.approx_visitors, len(visitors[row[:2]])) for row in reach)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, shop_dir):
    regions = {
        c["country_code"]: c["sales_region"] for c in read_rows(shop_dir, "countries")
    }
    groups = defaultdict(list)
    for order in get_latest_orders(shop_dir):
        if order["total_amount"] is not None and order["ordered_at"]:
            group_key = (regions.get(order["ship_country"]), order["ordered_at"].year)
            groups[group_key].append(order["total_amount"])
    estimates = approx_basket_quantiles(spark, shop_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in estimates:
        amounts = sorted(groups[row[:2]])
        tolerance = 0.005 * len(amounts) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_profile_is_close_to_exact_counts(spark, shop_dir):
    events = read_rows(shop_dir, "web_events")
    profile = approx_column_profile(spark, shop_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(EVENT_COLUMNS)
    for row in profile:
        counts = Counter(event[row.column_name] for event in events)
        assert (row.row_count, row.null_count) == (len(events), counts.pop(None, 0))
        assert is_close(row.approx_distinct, len(counts))
        top_count = {str(value): count for value, count in counts.items()}[
            row.top_value
        ]
        assert max(counts.values()) - top_count <= 0.01 * len(events)
        assert abs(row.approx_top_count - top_count) <= 0.01 * len(events)


def test_profile_of_null_and_unique_columns(spark):
    df = spark.range(0, 50_000, 1, 7).selectExpr("id", "string(NULL) AS nothing")
    unique_profile, null_profile = profile_columns(df, ["id", "nothing"]).collect()
    assert tuple(null_profile) == ("nothing", 50_000, 50_000, 0, None, 0)
    assert (
        0 <= int(unique_profile.top_value) < 50_000
        and 1 <= unique_profile.approx_top_count <= 500
    )
