"""Repair jobs that quarantine rejected records, reprocess rescued data and propagate deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.facts import ORDER_ITEMS, Feed
from tillhouse.functions.parsing import parse_day_first_date, parse_json_object
from tillhouse.operators.changes import FEED_COLUMNS, deleted_keys
from tillhouse.operators.dedup import all_not_null
from tillhouse.operators.merge import INSERT_ONLY
from tillhouse.sources.storage import materialize
from tillhouse.sources.tables import TransactionId, Table


def quarantine(
    feed: Feed,
    quarantine_path: str,
    bronze: DataFrame,
    step: TransactionId | None = None,
) -> Table:
    """Quarantine bronze records with an incomplete key, deduplicated, with their raw values and rejection ``cause``."""
    table = Table(bronze.sparkSession, quarantine_path, ["record_id"])
    rejected = bronze.withColumn("cause", feed.rejection_cause()).filter(
        all_not_null("cause")
    )
    table.merge(rejected.dropDuplicates(["record_id"]), INSERT_ONLY, step)
    return table


def reprocess_rescued(
    bronze: DataFrame,
    repaired_path: str,
    promoted_fields: Sequence[str] = ("warehouse",),
) -> Table:
    """Write a repaired copy of the bronze order lines, deduplicated by key, without modifying bronze.

    A missing date is recovered if it was rescued in day-first format, and ``dt_source`` records where the date came
    from. The rescued fields listed in ``promoted_fields`` become top-level columns.
    """
    lines = ORDER_ITEMS.survivors(bronze).withColumn(
        "_rescued", parse_json_object(F.col("rescued_data"))
    )
    rescued_dt = parse_day_first_date(F.col("_rescued")["dt"])
    repaired = lines.withColumns(
        {
            "dt": F.coalesce("dt", rescued_dt),
            "dt_source": F.when(all_not_null("dt"), "column")
            .when(rescued_dt.isNotNull(), "rescued")
            .otherwise("none"),
            **{name: F.col("_rescued")[name] for name in promoted_fields},
        }
    )
    table = Table(bronze.sparkSession, repaired_path, ORDER_ITEMS.key)
    table.overwrite(repaired.drop("_rescued"))
    return table


def purge_deleted(feed: Feed, changes: DataFrame, gold: Table) -> DataFrame:
    """Propagate permanent silver deletes to gold and return the deleted rows with their ``deleted_version``."""
    keys_to_delete = materialize(
        deleted_keys(changes, feed.key).withColumnsRenamed(
            dict(zip(feed.key, feed.gold_key))
        )
    )
    gold.delete(keys_to_delete)
    return (
        gold.last_changes()
        .drop(*FEED_COLUMNS)
        .join(keys_to_delete, list(feed.gold_key))
    )
