"""MERGE implemented with joins: apply a batch of keyed rows to the stored rows.

Keys are unique on both sides, so these joins have no hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    has_change_type,
)

# Marks a row that remains in the table, whether or not it was updated. Not emitted to the change feed.
KEPT = "kept"
CURRENT_ROW_TYPES = (KEPT, INSERT)


@dataclass(frozen=True)
class MergeRule:
    """Merge clauses as SQL expressions. The default updates matched rows and inserts unmatched ones.

    ``update_if`` and the ``assign`` expressions reference the target row as ``stored`` and the source row as ``new``.
    Columns missing from ``assign`` take the source value. ``delete_if`` references the resulting row as ``merged``;
    when true, the key is deleted instead of written.
    """

    update_if: str = "true"
    assign: Mapping[str, str] = field(default_factory=dict)
    delete_if: str = "false"


OVERWRITE = MergeRule()
INSERT_ONLY = MergeRule(update_if="false")
DELETE_MATCHED = MergeRule(delete_if="true")


def struct_sql(alias: str, columns: Sequence[str]) -> str:
    """Build a SQL struct of ``columns`` qualified by ``alias``. Structs compare field by field, with nulls lowest."""
    return f"struct({', '.join(f'{alias}.`{name}`' for name in columns)})"


def keep_max_by(order: Sequence[str]) -> MergeRule:
    """Keep the row that sorts last by ``order``, regardless of batch arrival order."""
    return MergeRule(
        update_if=f"{struct_sql('new', order)} > {struct_sql('stored', order)}"
    )


def keep_min_by(order: Sequence[str]) -> MergeRule:
    """Keep the row that sorts first by ``order``, regardless of batch arrival order."""
    return MergeRule(
        update_if=f"{struct_sql('new', order)} < {struct_sql('stored', order)}"
    )


def update_if_changed(columns: Sequence[str]) -> MergeRule:
    """Overwrite a stored row only if one of ``columns`` would change."""
    return MergeRule(
        update_if=f"{struct_sql('new', columns)} != {struct_sql('stored', columns)}"
    )


def increment_assignments(counters: Sequence[str]) -> dict[str, str]:
    """Build assignments that add each counter's new value to its stored value."""
    return {name: f"stored.`{name}` + new.`{name}`" for name in counters}


def join_batch_to_stored(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    null_safe: bool,
    how: str = "inner",
) -> DataFrame:
    """Join the batch (aliased ``new``) to the stored rows (aliased ``stored``) on ``key``."""
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"stored.`{name}` {equality_op} new.`{name}`" for name in key
    )
    return batch.alias("new").join(stored.alias("stored"), F.expr(condition), how)


def inserted_rows(
    stored: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    rule: MergeRule,
    null_safe: bool = True,
) -> DataFrame:
    """Return the batch rows whose key is not stored yet, excluding those that match ``rule.delete_if``."""
    unmatched = (
        batch
        if stored is None
        else join_batch_to_stored(stored, batch, key, null_safe, "left_anti")
    )
    return unmatched.alias("merged").filter(f"({rule.delete_if}) IS NOT TRUE")


def apply_matched_clauses(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    rule: MergeRule,
    null_safe: bool = True,
) -> DataFrame:
    """Apply ``rule`` and label each stored row as deleted or kept. Updates also emit a preimage and a postimage."""

    def image_sql(change_type: str, row: str) -> str:
        return f"struct('{change_type}' AS {CHANGE_TYPE}, {row} AS image)"

    assignments = (
        f"CAST({rule.assign.get(name, f'new.`{name}`')} AS {dtype}) AS `{name}`"
        for name, dtype in stored.dtypes
    )
    images = f"""CASE
        WHEN applies IS NOT TRUE THEN array({image_sql(KEPT, "earlier")})
        WHEN {rule.delete_if} THEN array({image_sql(DELETE, "earlier")})
        ELSE array({image_sql(PREIMAGE, "earlier")}, {image_sql(POSTIMAGE, "merged")}, {image_sql(KEPT, "merged")})
    END"""
    return (
        join_batch_to_stored(
            stored, batch.selectExpr("*", "true AS _offered"), key, null_safe, "right"
        )
        .selectExpr(
            f"_offered AND ({rule.update_if}) AS applies",
            f"{struct_sql('stored', stored.columns)} AS earlier",
            f"struct({', '.join(assignments)}) AS merged",
        )
        .selectExpr(f"inline({images})")
        .select("image.*", CHANGE_TYPE)
    )


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    rule: MergeRule = OVERWRITE,
    null_safe: bool = True,
) -> DataFrame:
    """Merge ``batch`` into ``stored`` and return the resulting rows.

    With ``null_safe=False``, keys are compared with SQL ``=``: a null key matches nothing and is inserted
    again by every batch that contains it.
    """
    retained = (
        apply_matched_clauses(stored, batch, key, rule, null_safe)
        .filter(has_change_type(*CURRENT_ROW_TYPES))
        .drop(CHANGE_TYPE)
    )
    return retained.unionByName(inserted_rows(stored, batch, key, rule, null_safe))
