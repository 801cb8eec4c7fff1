"""Check the gold marts against hand-calculated results for a small synthetic dataset.

The latest order revisions are:

====== ======== ========== ====== ======== =====================
order  customer day        region amount   lines
====== ======== ========== ====== ======== =====================
1      1 (pro)  2024-01-10 North  30       2 lamps and 1 desk
2      1 (pro)  2024-03-05 North  50       5 lamps
3      2 (home) 2024-03-20 none   20       2 desks
4      guest    2024-03-31 North  unknown  none
====== ======== ========== ====== ======== =====================
"""

from datetime import date
from decimal import Decimal

import pytest

from tarnhouse.gold import customers, marketing, products, sales
from tarnhouse.sources.datasets import SCHEMAS
from tests.support import at, to_multiset, create_df

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def order(order_id, revision, customer_id, ordered_at, country, amount, **quantities):
    return {
        "order_id": order_id,
        "revision": revision,
        "customer_id": customer_id,
        "ordered_at": at(ordered_at),
        "ship_country": country,
        "total_amount": amount and Decimal(amount),
        "order_lines": [
            (sku, quantity, Decimal(10)) for sku, quantity in quantities.items()
        ],
    }


def make_event(event_id, event_time, visitor_id, customer_id, event_type, campaign_id):
    return (
        event_id,
        at(event_time),
        at(event_time),
        visitor_id,
        customer_id,
        event_type,
        campaign_id,
    )


def make_customer_change(change_id, customer_id, updated_at, segment):
    keys = {
        "change_id": change_id,
        "customer_id": customer_id,
        "updated_at": at(updated_at),
    }
    return keys | {"is_deleted": False, "segment": segment}


TABLES = {
    "shop_orders": [
        order(1, 1, 2, "2023-12-31", "XX", 999, desk=99),
        *[order(1, 2, 1, "2024-01-10", "XA", 30, lamp=2, desk=1)] * 2,
        order(2, 1, 1, "2024-03-05", "XA", 50, lamp=5),
        order(3, 1, 2, "2024-03-20", "xa", 20, desk=2),
        order(4, 1, None, "2024-03-31 23:59", "XA", None),
    ],
    "crm_customers": [
        make_customer_change(2, 1, "2022-01-01", "home"),
        make_customer_change(1, 1, "2023-01-01", "pro"),
        make_customer_change(3, 2, "2023-01-01", "home"),
    ],
    "web_events": [
        make_event(1, "2024-01-03", 7, 1, "view", 1),
        make_event(2, "2024-01-09", 7, 1, "cart", 1),
        *[make_event(3, "2024-01-10", 7, 1, "purchase", 1)] * 2,
        make_event(4, "2024-03-12", 8, 2, "cart", 1),
        make_event(5, "2024-03-13", 8, 2, "view", 1),
        make_event(6, "2024-03-06", 7, 1, "purchase", None),
    ],
    "campaigns": [(1, "Spring", "mail"), (2, "Quiet", "ads")],
    "countries": [("XA", "Xania", "North")],
    "erp_products": [("lamp", "Lamp", " lighting"), ("desk", "Desk", "HOME")],
    "product_categories": [(1, "Home", None), (2, "Lighting", 1)],
}

EXPECTED = {
    sales.revenue_by_region_month: [
        ("North", JANUARY, 1, 30),
        ("North", MARCH, 2, 50),
        (None, MARCH, 1, 20),
    ],
    sales.avg_basket_by_segment: [("pro", 2, 1, 80, 40.0), ("home", 1, 1, 20, 20.0)],
    sales.revenue_trend: [
        ("North", JANUARY, 30, None, None, 30, None),
        ("North", FEBRUARY, 0, 30, None, 30, None),
        ("North", MARCH, 50, 0, None, 80, None),
    ],
    marketing.conversion_by_campaign: [
        (1, "Spring", "mail", 2, 1, 0.5),
        (2, "Quiet", "ads", 0, 0, None),
    ],
    # Order 3 has a touchpoint exactly seven days earlier; order 2 has none in its lookback window.
    marketing.campaign_attribution: [(1, "mail", 2, 2, 50), (None, None, 2, 1, 50)],
    # Visitor 8 adds to the cart before viewing, and visitor 7 skips checkout.
    marketing.conversion_funnel: [(1, 2, 2, 1, 0, 0), (None, 1, 0, 0, 0, 0)],
    marketing.period_entity_count: [("purchase", JANUARY, 1, 1)],
    customers.drill_across: [
        ("pro", JANUARY, 1, 30, 3, 1, 30.0),
        ("pro", MARCH, 1, 50, 1, 1, 50.0),
        ("home", MARCH, 1, 20, 2, 1, 20.0),
        (None, MARCH, 1, 0, 0, 0, None),
    ],
    products.top_products_by_region: [
        ("North", JANUARY, 1, "lamp", "Lamp", 7, 70, 0.875),
        ("North", JANUARY, 2, "desk", "Desk", 1, 10, 0.125),
        (None, JANUARY, 1, "desk", "Desk", 2, 20, 1.0),
    ],
    products.category_tree_revenue: [
        (1, "Home", 2, 30, 100, 3),
        (2, "Lighting", 1, 70, 70, 2),
    ],
}


@pytest.fixture(scope="module")
def tiny_shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        create_df(spark, SCHEMAS[name], rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_mart_matches_expected_rows(spark, tiny_shop, job):
    assert to_multiset(job(spark, tiny_shop)) == to_multiset(EXPECTED[job])
