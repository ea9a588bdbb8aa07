"""Connect each live job to its source tables in the lakehouse. Results are stored under ``live/<name>``."""

from __future__ import annotations

from functools import partial

from tillhouse.dimensions import PRODUCTS
from tillhouse.facts import ORDER_ITEMS, RETURNS, SHIPMENTS
from tillhouse.jobs.summary import follow_gold
from tillhouse.lakehouse import Lakehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.streaming import aggregates, customers, orders


def update_live_tables(lake: Lakehouse) -> dict[str, Table]:
    """Update all live tables after a scheduled run. Category demand is skipped until the product dimension exists."""
    spark = lake.spark
    silver_path = lake.path("silver", ORDER_ITEMS.name)
    lines_path, shipments_path, returns_path = (
        lake.path("bronze", feed.name) for feed in (ORDER_ITEMS, SHIPMENTS, RETURNS)
    )
    jobs = {
        "summary": partial(aggregates.maintain_summary, spark, silver_path),
        "daily_summary": partial(follow_gold, lake.table("gold", ORDER_ITEMS.name)),
        "hourly_revenue": partial(
            aggregates.maintain_hourly_revenue, spark, silver_path
        ),
        "customer_totals": partial(
            customers.maintain_customer_totals, spark, silver_path
        ),
        "order_sessions": partial(orders.maintain_sessions, spark, silver_path),
        "confirmed_returns": partial(
            orders.match_returns, spark, silver_path, returns_path
        ),
        "unshipped_alerts": partial(
            orders.alert_unshipped, spark, lines_path, shipments_path, complete=True
        ),
    }
    if lake.table("gold", PRODUCTS.name).exists():
        jobs["category_demand"] = partial(
            aggregates.maintain_category_demand,
            spark,
            silver_path,
            lake.model().products,
        )
    tables = run_concurrently(
        spark, lambda name: jobs[name](*lake.output("live", name)), jobs
    )
    return dict(zip(jobs, tables))
