"""Test the cleaning, parsing and business rules on individual values. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted
from tillhouse.facts import order_items, returns, shipments
from tillhouse.functions import cleaning, csv_text, parsing
from tillhouse.functions.dates import date_key, month_of
from tillhouse.session import configured

RULES = {
    "quantity": (
        cleaning.clean_quantity,
        {
            "1": 1,
            "tWo": 2,
            "3.0": 3,
            " 2 ": 2,
            "2.9": 2,
            "-1": -1,
            "+7": 7,
            "-0.5": 0,
            "999999999": 999_999_999,
        },
        [" two", "three", "1234567890", "2.", ".5", "1e3", "\t2", "2\n", "-", ":", ""],
    ),
    "digits only": (
        cleaning.digits_only_number,
        {
            "1250": 1250,
            "₹1,250": 1250,
            "$12.50": 1250,
            "-5": 5,
            " 12 each": 12,
            "007": 7,
            "10%": 10,
            "1%5": 15,
        },
        ["n/a", "१२", "0000000001", "%", ""],
    ),
    "signed decimal": (
        cleaning.signed_decimal_number,
        {"$12.50": Decimal("12.5"), "₹1,250": 1250, "-5%": -5},
        ["1.005", "1.2.3", "5-", "Rs. 5", "1234567890", ""],
    ),
    "channel": (
        cleaning.clean_channel,
        {"web": "website", "app": "mobile", "WEB": "web", " app": " app"},
        [],
    ),
    "coupon": (cleaning.clean_coupon, {" FÊTE ": " fête ", "": ""}, []),
    "label": (
        cleaning.clean_label,
        {" dhl ": "DHL", "\tdhl\xa0": "\tDHL\xa0", "é": "É", "  ": ""},
        [],
    ),
    "code": (cleaning.clean_code, {" toys ": "TOYS"}, ["", "  "]),
    "date": (
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29), " 2025-01-01 ": date(2025, 1, 1)},
        [
            "2025-02-29",
            "0000-01-01",
            "31-12-2024",
            "2024/12/31",
            "2025-1-1",
            "2025",
            "2025-01-01 10:00:00",
            "",
        ],
    ),
    "day-first date": (
        parsing.parse_day_first_date,
        {"31-12-2024": date(2024, 12, 31)},
        ["30-02-2025", "1-1-2025"],
    ),
    "timestamp": (
        parsing.parse_timestamp,
        {
            " 2025-01-02 03:04:05 ": datetime(2025, 1, 2, 3, 4, 5),
            "2025-01-02T03:04:05.5Z": datetime(2025, 1, 2, 3, 4, 5, 500_000),
        },
        [
            "2025-01-02",
            "2025-01-02 24:00:00",
            "2025-01-02 03:04:05+01:00",
            "2025-01-02 03:04:05.1234567",
            "soon",
        ],
    ),
    "int": (
        partial(parsing.parse_exact, kind="int"),
        {"007": 7, "-1": -1},
        ["+1", " 1", "2147483648", "1.0"],
    ),
    "money": (
        partial(parsing.parse_exact, kind="decimal(18,2)"),
        {"-12.4": Decimal("-12.4"), "5": 5},
        ["12,40", "1.005", "1" * 17],
    ),
    "json object": (
        parsing.parse_json_object,
        {'{"a": "1", "b": null}': {"a": "1", "b": None}, " {} ": {}},
        [
            '{"a": "1"',
            '{"a": "1"} x',
            '{"a": "1"},{}',
            "{'a': '1'}",
            '[{"a": "1"}]',
            "null",
            "",
        ],
    ),
    "csv fields": (
        csv_text.split_fields,
        {
            "a,,b,": ["a", "", "b", ""],
            '"a,b",c': ["a,b", "c"],
            '"","""", x ,"say ""hi"", twice"': ["", '"', " x ", 'say "hi", twice'],
            '",",",,"': [",", ",,"],
            '"unclosed,b': ['"unclosed', "b"],
            f'"{"x" * 100_000}",y': ["x" * 100_000, "y"],
        },
        [],
    ),
    "first line": (
        csv_text.first_line,
        {"\ufeff\r\n\na,b\r\nc": "a,b", "a": "a"},
        ["", "\ufeff", "\n\r\n"],
    ),
}


@pytest.mark.parametrize("name", RULES)
def test_rule_handles_valid_invalid_and_null_inputs(spark, name):
    rule, valid_cases, invalid_inputs = RULES[name]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None])}
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", rule(F.col("text"))).collect()) == expected


def test_discounts_round_half_away_from_zero_and_nulls_propagate(spark):
    lines = spark.sql(
        """VALUES (1, 1, 0.05, 10.0, 1.0), (2, -1, 0.05, 10.0, 0.0), (3, 2, 5.00, NULL, 1.0), (4, 2, 5.00, 0.0, NULL)
        AS lines(line, quantity, unit_price, discount_pct, tax_amount)"""
    )
    assert collect_sorted(
        order_items.with_amounts(lines),
        "line",
        "gross_amount",
        "total_discount_amount",
        "net_amount",
    ) == [
        (1, Decimal("0.05"), Decimal("0.01"), Decimal("1.04")),
        (2, Decimal("-0.05"), Decimal("-0.01"), Decimal("-0.04")),
        (3, 10, None, None),
        (4, 10, 0, None),
    ]


def test_amounts_keep_precision_at_max_cleaned_values(spark):
    max_value = "CAST(999999999 AS decimal(18,2))"
    lines = spark.sql(
        f"SELECT 999999999 quantity, {max_value} unit_price, {max_value} discount_pct, {max_value} tax_amount"
    )
    assert (
        order_items.with_amounts(lines).first().total_discount_amount
        == Decimal(999_999_999**3) / 100
    )


def test_return_window_ends_after_fifteenth_calendar_day(spark):
    returns_df = spark.sql(
        """SELECT TIMESTAMP_NTZ '2025-01-16 23:59:59' AS return_ts, date(day) AS order_dt
        FROM VALUES ('2025-01-01'), ('2024-12-31'), ('2025-01-17'), (NULL) AS orders(day)"""
    )
    columns = ("return_days", "is_within_policy", "is_late_return")
    assert collect_sorted(returns.enrich(returns_df), *columns) == [
        (None, 0, 0),
        (-1, 1, 0),
        (15, 1, 0),
        (16, 0, 1),
    ]
    assert collect_sorted(returns.enrich(returns_df, policy_days=16), *columns)[-1] == (
        16,
        1,
        0,
    )


def test_unknown_carriers_are_international_and_undated_orders_are_not_weekend(spark):
    shipments_df = spark.sql(
        """VALUES ('BLUEDART', DATE '2025-01-04'), ('DHL', DATE '2025-01-05'), ('UPS', DATE '2025-01-06'), (NULL, NULL)
        AS parcels(carrier, order_dt)"""
    )
    assert collect_sorted(
        shipments.enrich(shipments_df), "carrier", "carrier_group", "is_weekend"
    ) == [
        (None, "International", 0),
        ("BLUEDART", "Domestic", 1),
        ("DHL", "International", 1),
        ("UPS", "International", 0),
    ]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Kiritimati"])
def test_dates_do_not_depend_on_session_time_zone(spark, zone):
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        timestamps = spark.range(1).select(
            parsing.parse_timestamp(F.lit("2025-03-31T23:30:00Z")).alias("moment")
        )
        row = (
            timestamps.withColumn("month", month_of("moment"))
            .select("*", date_key("month"))
            .first()
        )
    assert tuple(row) == (datetime(2025, 3, 31, 23, 30), date(2025, 3, 1), "20250301")
