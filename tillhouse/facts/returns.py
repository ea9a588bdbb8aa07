"""Returns feed: keyed by order ID and return timestamp, and checked against the return policy in gold.

A return resent with the same order date and the same raw timestamp string is a duplicate and is ignored.
Any other record for the same order and parsed timestamp is a correction and replaces the stored return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.facts.feed import KEY_TEXT, Feed
from tillhouse.functions.cleaning import clean_label
from tillhouse.functions.dates import date_key, to_day, flag
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.parsing import parse_date, parse_timestamp

# Maximum days from order to return allowed by the return policy.
RETURN_WINDOW_DAYS = 15

_COLUMNS = {
    "order_id": "bigint",
    "return_ts": "string",
    "order_dt": "string",
    "reason": "string",
    "return_id": "bigint",
    "product_id": "bigint",
    "refund_amount": MONEY_TYPE,
}


def enrich(returns: DataFrame, policy_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Add the date key, days to return and policy flags. Both flags are 0 if the order date is null."""
    return_days = F.datediff(to_day("return_ts"), "order_dt")
    return returns.withColumns(
        {
            "date_id": date_key("order_dt"),
            "return_days": return_days,
            "is_within_policy": flag(return_days <= policy_days),
            "is_late_return": flag(return_days > policy_days),
        }
    )


RETURNS = Feed(
    name="order_returns",
    bronze_archive="raw_returns",
    changes_archive="return_changes",
    columns=_COLUMNS,
    key=("order_id", "return_ts"),
    gold_key=("order_id", "return_ts"),
    silver_month="return_ts",
    gold_month="return_ts",
    cleaning={"order_dt": parse_date, "reason": clean_label},
    enrich=enrich,
    gold_columns=(
        *_COLUMNS,
        "date_id",
        "return_days",
        "is_within_policy",
        "is_late_return",
    ),
    parse_key=parse_timestamp,
    repeat_columns=(KEY_TEXT, "order_dt"),
)
