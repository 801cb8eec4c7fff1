"""Models meet quality thresholds on held-out data, without target leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnhouse.learning.buyers import (
    learn_customer_segments,
    predict_repeat_purchase,
    segment_customers,
)
from tarnhouse.learning.categories import learn_product_categories, predict_categories
from tarnhouse.learning.contact_links import learn_contact_links, link_contacts
from tarnhouse.learning.forecast import forecast_orders
from tarnhouse.quality.load_monitor import (
    daily_loads,
    detect_load_anomalies,
    flag_anomalies,
)
from tarnhouse.silver.current import load_orders, load_regional_orders
from tarnhouse.sources.datasets import SCHEMAS, load
from tests.support import at, to_multiset, create_df, read_rows, measure_shuffle_bytes

CUTOFF = date(2024, 4, 1)
ORDERS_SCHEMA = "customer_id long, ordered_at timestamp_ntz, total_amount decimal(12,2)"


def test_category_model_meets_accuracy_threshold(spark, data_root):
    predictions = learn_product_categories(spark, f"{data_root}/sf0.1").toPandas()
    labelled = predictions.dropna(subset="known_category_id")
    assert len(labelled) >= 2_000
    assert (labelled.known_category_id == labelled.predicted_category_id).mean() >= 0.7
    assert predictions.sku.is_unique and predictions.confidence.between(0, 1).all()
    assert predictions.predicted_category_id.isin(labelled.known_category_id).all()


def test_category_model_has_no_label_leakage(spark):
    schema = "sku string, product_name string, blurb string, known_category_id long"
    products = [(f"S{n}", f"only{n}", None, n) for n in range(20)] + [
        ("blank", None, None, None)
    ]
    scored = predict_categories(create_df(spark, schema, products))
    assert scored.quality == {"labelled": 20, "accuracy": 0}
    assert scored.predictions.dropna(subset=["predicted_category_id"]).count() == 21
    unlabelled_df = predict_categories(
        create_df(spark, schema, products[-1:])
    ).predictions
    assert to_multiset(unlabelled_df) == to_multiset([("blank", None, None, None)])


def test_contact_linking_is_accurate_without_label_leakage(spark, data_root):
    contacts = load(spark, f"{data_root}/sf0.01", "helpdesk_contacts")
    changes = load(spark, f"{data_root}/sf0.01", "crm_customers")
    scored = link_contacts(contacts, changes)
    predictions = scored.predictions.toPandas().set_index("contact_id")
    confirmed = predictions.dropna(subset="confirmed_customer_id")
    accuracy = (
        confirmed.confirmed_customer_id == confirmed.predicted_customer_id
    ).mean()
    assert scored.quality["accuracy"] == pytest.approx(accuracy) and accuracy >= 0.9

    contact_id = confirmed.index.min()
    corrupted_label = F.expr(
        f"if(contact_id = {contact_id}, -1, confirmed_customer_id)"
    )
    rescored = link_contacts(
        contacts.withColumn("confirmed_customer_id", corrupted_label), changes
    )
    [rescored_row] = rescored.predictions.where(f"contact_id = {contact_id}").collect()
    assert rescored_row[2:] == (
        predictions.predicted_customer_id[contact_id],
        predictions.match_score[contact_id],
    )


@pytest.mark.parametrize("size", [3, 60])
def test_contact_linking_handles_typos_with_shared_phone_and_address(spark, size):
    rng, contacts, changes = random.Random(1), [], []
    for n in range(600):
        first_name, last_name = (
            "".join(rng.choices("abcdefghiklmnoprstu", k=7)) for _ in range(2)
        )
        address = {"street": f"{n // size} rue du bac", "city": "Lyon"}
        phone = str(random.Random(n // size).randrange(10**9))
        person = {
            "full_name": f"{first_name} {last_name}",
            "email": f"{first_name}@a.example",
            "phone": phone,
        }
        changes.append({"customer_id": n} | person | address)
        contacts.append(
            (
                n,
                None,
                first_name[:-1] + "z",
                last_name,
                f"{n}@b.example",
                phone,
                address,
                n,
            )
        )
    scored = link_contacts(
        create_df(spark, SCHEMAS["helpdesk_contacts"], contacts),
        create_df(spark, SCHEMAS["crm_customers"], changes),
    )
    assert scored.quality["accuracy"] >= 0.95


def test_linking_in_one_city_bounds_shuffle_bytes_per_contact(spark):
    # All personal details are synthetic.
    rng, contacts, changes = random.Random(2), [], []
    for n in range(5_000):
        first_name, last_name = (
            "".join(rng.choices("abcdefghiklmnoprstu", k=9)) for _ in range(2)
        )
        address = {"street": f"{n} rue du bac", "city": "Lyon"}
        phone = str(rng.randrange(10**9))
        person = {
            "full_name": f"{first_name} {last_name}",
            "email": f"{n}@a.example",
            "phone": phone,
        }
        changes.append({"customer_id": n} | person | address)
        contacts.append(
            (n, None, first_name, last_name, f"{n}@b.example", phone, address, n)
        )
    input_dfs = [
        create_df(spark, SCHEMAS["helpdesk_contacts"], contacts),
        create_df(spark, SCHEMAS["crm_customers"], changes),
    ]
    scored, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: link_contacts(*input_dfs)
    )
    assert scored.quality == {"labelled": 5_000, "accuracy": 1}
    assert shuffle_bytes / len(contacts) < 3_500


def test_linking_returns_one_valid_row_per_edge_case_contact(
    spark, awkward_dir, as_if_large
):
    rows = learn_contact_links(spark, awkward_dir).collect()
    assert len(rows) == len(read_rows(awkward_dir, "helpdesk_contacts"))
    for row in rows:
        assert (row.match_score is None) == (row.predicted_customer_id is None)
        assert 0 <= (row.match_score or 0) <= 1


def test_repeat_purchase_model_meets_auc_and_calibration_without_leakage(
    spark, data_root
):
    orders = load_orders(spark, f"{data_root}/sf0.1")
    scored = predict_repeat_purchase(orders, CUTOFF)
    predictions = scored.predictions.toPandas().set_index("customer_id").sort_index()
    positives = predictions.bought_again.sum()
    negatives = (~predictions.bought_again).sum()
    auc = (
        predictions.probability.rank()[predictions.bought_again].mean()
        - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.72 and scored.quality["roc_area"] == pytest.approx(auc, abs=1e-3)
    assert abs(predictions.probability.mean() - predictions.bought_again.mean()) <= 0.08

    pre_cutoff = predict_repeat_purchase(
        orders.where(f"ordered_at < '{CUTOFF}'"), CUTOFF
    )
    pre_cutoff_predictions = (
        pre_cutoff.predictions.toPandas().set_index("customer_id").sort_index()
    )
    assert np.allclose(
        pre_cutoff_predictions.probability, predictions.probability, rtol=0, atol=1e-9
    )


def test_customer_segments_explain_most_of_the_variance(spark, data_root):
    segments = learn_customer_segments(spark, f"{data_root}/sf0.01").toPandas()
    features = np.log1p(
        segments[["recency_days", "order_count", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(segments.cluster_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert len(segments) >= 500 and set(segments.cluster_no) <= set(range(5))
    assert inertia / (features**2).to_numpy().sum() <= 0.42


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_models_handle_few_or_no_orders(spark, customers):
    orders = create_df(
        spark,
        ORDERS_SCHEMA,
        [(n, at("2024-03-31 23:59"), None) for n in range(customers)],
    )
    assert to_multiset(segment_customers(orders).select("cluster_no")) == to_multiset(
        [(0,)] * customers
    )
    probabilities = predict_repeat_purchase(orders, CUTOFF).predictions.select(
        "probability"
    )
    assert to_multiset(probabilities) == to_multiset([(0.5,)] * customers)


def test_forecast_beats_baseline_without_leakage(spark, data_root):
    orders = load_regional_orders(spark, f"{data_root}/sf0.1")
    start = date(2024, 5, 1)
    forecast_df = forecast_orders(orders, start)
    predictions = forecast_df.toPandas()
    estimates = predictions[["forecast_orders", "baseline_orders"]]
    errors = estimates.sub(predictions.actual_orders, axis=0).abs().sum()
    assert errors.forecast_orders < 0.9 * errors.baseline_orders
    assert (predictions.groupby("sales_region").size() == 28).all() and (
        predictions.forecast_orders >= 0
    ).all()
    pre_cutoff_df = forecast_orders(orders.where(f"ordered_at < '{start}'"), start)
    assert to_multiset(pre_cutoff_df.drop("actual_orders")) == to_multiset(
        forecast_df.drop("actual_orders")
    )


def test_flags_injected_anomalies_but_not_weekly_seasonality(spark):
    rng, rows = random.Random(8), []
    anomalies = {40: "volume", 45: "volume", 50: "delay", 55: "bad_rows"}
    for day_index in range(60):
        day = at("2024-01-01 12:00") + timedelta(days=day_index)
        baseline_count = (300 if day.weekday() == 5 else 100) + rng.randint(-9, 9)
        row_count = {40: 0, 45: 400}.get(day_index, baseline_count)
        for _ in range(row_count):
            delay = timedelta(
                minutes=rng.randint(5, 15) * (60 if day_index == 50 else 1)
            )
            rows.append(
                (
                    "feed",
                    day,
                    day - delay,
                    rng.random() < (0.4 if day_index == 55 else 0.02),
                )
            )
    schema = "feed string, arrived_at timestamp_ntz, happened_at timestamp_ntz, is_bad boolean"
    flagged = (
        flag_anomalies(daily_loads(create_df(spark, schema, rows)))
        .where("is_anomaly")
        .collect()
    )
    assert {
        (row.load_date - date(2024, 1, 1)).days: row.unusual for row in flagged
    } == anomalies


def test_load_monitoring_covers_all_rows_with_low_anomaly_rate(spark, data_root):
    loads = detect_load_anomalies(spark, f"{data_root}/sf0.01").toPandas()
    for table in ("web_events", "shop_orders"):
        row_count = load(spark, f"{data_root}/sf0.01", table).count()
        assert loads[loads.feed == table].row_count.sum() == row_count
    paths = [
        row["file_path"] for row in read_rows(f"{data_root}/sf0.01", "landing_files")
    ]
    file_feeds = {"/".join(path.split("/")[:-1][:4]) for path in paths}
    messages = read_rows(f"{data_root}/sf0.01", "partner_messages")
    partner_feeds = {f"partner/{message['partner_id']}" for message in messages}
    assert set(loads.feed) == {"web_events", "shop_orders"} | file_feeds | partner_feeds
    assert 0 < loads.is_anomaly.mean() < 0.05


def test_flags_malformed_csv_rows_and_stopped_feed(spark, tmp_path):
    files = []
    for day_index in range(50):
        day = at("2024-01-01 22:00") + timedelta(days=day_index)
        extra_field = ",extra" * (day_index == 30)
        records = [f'{n},{day:%Y-%m-%d},"two\nlines"{extra_field}' for n in range(40)]
        csv_bytes = "\n".join(["Ticket ID,Opened-On,Message", *records]).encode()
        for env in ("prod", "test")[: 1 + (day_index < 47)]:
            files.append(
                (f"source/{env}/helpdesk/tickets_v1/{day_index}.csv", day, csv_bytes)
            )
    for name in ("landing_files", "web_events", "shop_orders", "partner_messages"):
        df = create_df(spark, SCHEMAS[name], files if name == "landing_files" else [])
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    loads = detect_load_anomalies(spark, str(tmp_path)).collect()
    assert {(row.row_count, row.delay_minutes) for row in loads} == {
        (40, 22 * 60),
        (0, None),
    }
    flagged = [row for row in loads if row.is_anomaly]
    assert {
        (r.feed[7:11], (r.load_date - date(2024, 1, 1)).days, r.unusual)
        for r in flagged
    } == {
        ("prod", 30, "bad_rows"),
        ("test", 30, "bad_rows"),
        *(("test", day_index, "volume") for day_index in (47, 48, 49)),
    }
