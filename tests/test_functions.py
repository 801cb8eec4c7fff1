"""Table-driven tests for text, date, JSON and key expressions."""

import unicodedata
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tarnhouse.functions import dates, text
from tarnhouse.functions.measures import surrogate_key
from tarnhouse.functions.strict_json import with_json_fields
from tarnhouse.runtime import session_settings
from tests.support import at, create_df, get_query_plan


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that asserts an expression's result for each ``value`` and null propagation."""

    def assert_expression(expression, cases, data_type="string"):
        cases = cases | {None: None}
        df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert dict(df.select("value", expression).collect()) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_snake_case(check):
    cases = {"HubOuest - B": "hubouest___b", " a/B.c\\É\t": "_a_b_c_é\t", "": ""}
    check(text.snake_case("value"), cases)
    assert {name: text.snake_case_name(name) for name in cases} == cases


def test_normalize_text_matches_unicode_decomposition(check):
    def normalize(value):
        decomposed = unicodedata.normalize("NFD", value.strip(" ").lower())
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    letters = [
        chr(c)
        for c in (*range(0xC0, 0x250), *range(0x386, 0x500), *range(0x1E00, 0x1F70))
    ]
    values = [*filter(str.isalpha, letters), " Éclairage ", "\tİß"]
    check(text.normalize_text("value"), {value: normalize(value) for value in values})


def test_normalize_street_is_idempotent(check):
    cases = {
        "1, R.  r Av.Foch bd": "1 rue rue av.foch boulevard",
        "pl.. É": "pl.. é",
        ",\t": None,
    }
    check(text.normalize_street("value"), cases)
    check(text.normalize_street(text.normalize_street("value")), cases)


def test_parse_date(check):
    valid_cases = {
        " 03/04/2024 ": date(2024, 4, 3),
        "04/25/2024": date(2024, 4, 25),
        "20240229": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid_inputs = [
        "2023-02-30",
        "3/4/24",
        "0000-01-01",
        "2024-01-01\n",
        "2024-01-01 00:00",
        "2024",
        "",
    ]
    check(dates.parse_date("value"), valid_cases | dict.fromkeys(invalid_inputs))
    custom_format_cases = {"01.02.2024": date(2024, 2, 1), "01x02x2024": None}
    check(dates.parse_date("value", ["dd.MM.yyyy"]), custom_format_cases)


def test_parse_iso_timestamp(check):
    valid_cases = {
        "2024-03-31T02:30:00Z": at("2024-03-31 02:30"),
        "2024-01-01T00:30+02": at("2023-12-31 22:30"),
        "2024-01-01T00:00:00.5-0130": at("2024-01-01 01:30:00.500"),
        "20240701T100000Z": at("2024-07-01 10:00"),
        "20240701T1015+02:00": at("2024-07-01 08:15"),
        "2024-07-01T10:00:00,5Z": at("2024-07-01 10:00:00.500"),
        "2024-07-01T10Z": at("2024-07-01 10:00"),
    }
    invalid_inputs = [
        "2024-01-01T00:00:00",
        "2024-02-30T00:00:00Z",
        "2024-01-01T25:00:00Z",
        "now",
    ]
    check(
        dates.parse_iso_timestamp("value"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_iso_week_and_ordinal_dates(check):
    days = [
        date(year, 1, 1) + timedelta(n)
        for year in range(2014, 2029)
        for n in range(-8, 62)
    ]
    formats = ("%G-W%V-%uT02:30Z", "%GW%V%uT0330+01", "%Y-%jT02:30:00Z", "%Y%jT02,5Z")
    valid_cases = {
        day.strftime(fmt): at(f"{day} 02:30") for day in days for fmt in formats
    }
    invalid_dates = [
        "2024-W53-1",
        "2024-W00-7",
        "2024-W10-8",
        "2024-W10",
        "2023-366",
        "2024-000",
    ]
    check(
        dates.parse_iso_timestamp("value"),
        valid_cases | {f"{day}T10Z": None for day in invalid_dates},
    )


def test_decimal_fraction_applies_to_last_time_component(check):
    valid_cases = {
        "2024-07-01T10.25Z": at("2024-07-01 10:15"),
        "2024-07-01T10:15,1-02": at("2024-07-01 12:15:06"),
        f"2024-07-01T23.{'9' * 40}Z": at("2024-07-01 23:59:59.999999"),
        f"2024-07-01T10:00:00.{'1234567' * 6}Z": at("2024-07-01 10:00:00.123456"),
        "19690701T100000,1234567Z": at("1969-07-01 10:00:00.123456"),
    }
    invalid_inputs = [
        "2024-07-01T10.5:30Z",
        "2024-07-01T10.Z",
        "20240701T1060Z",
        "2024183T10+25",
    ]
    check(
        dates.parse_iso_timestamp("value"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamp_arithmetic_ignores_session_time_zone(check):
    hour_cases = {at("2024-03-31 02:59"): at("2024-03-31 02:00")}
    check(dates.hour_start("value"), hour_cases, "timestamp_ntz")
    epoch_cases = {
        at("1969-12-31 23:59:59.500"): -1,
        at("2024-03-31 02:30"): 1_711_852_200,
    }
    check(dates.epoch_seconds("value"), epoch_cases, "timestamp_ntz")


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    invalid_result = (False, None, None, None)
    cases = {
        '{"n":1,"n":2,"p":1.005,"l":[{"s":"a"},{"s":1},3]}': (
            True,
            2,
            Decimal("1.01"),
            [("a",), (None,), None],
        ),
        ' {"n":2147483648,"p":1e2,"l":{}} ': (True, None, Decimal(100), None),
        '{"n":1.0,"P":1,"l":[]}': (True, None, None, []),
        '{"n":"1","p":"1"}': (True, None, None, None),
        f'{{"n":{"9" * 1100},"p":0.{"6" * 1100},"l":[{{"s":"{"7" * 1100}"}}]}}': (
            True,
            None,
            Decimal("0.67"),
            [("7" * 1100,)],
        ),
        **dict.fromkeys(
            ['{"n":1},"end-of-text-5d1c9b7e"', '{"n":1},"42"]'], invalid_result
        ),
        **dict.fromkeys(
            ['{"n":1} x', '{"n":1},1', '{"n":1}]', "[{}]", "{'n':1}", "", None],
            invalid_result,
        ),
    }
    documents_df = create_df(spark, "doc string", [(doc,) for doc in cases])
    original_conf = spark.conf.getAll
    parsed_df = with_json_fields(
        documents_df, "doc", "n int, p decimal(12,2), l array<struct<s:string>>"
    )
    assert {row.doc: row[1:] for row in parsed_df.collect()} == cases
    assert get_query_plan(parsed_df.where("n > 1 AND p > 1")).count("parseJson") == 1
    assert spark.conf.getAll == original_conf


def test_surrogate_keys_distinguish_nulls_from_empty_strings(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), (None, None), ('a","y":"', None)]
    keys_df = create_df(spark, "x string, y string", pairs * 2).select(
        surrogate_key("x", "y")
    )
    assert keys_df.dropna().distinct().count() == len(pairs)
