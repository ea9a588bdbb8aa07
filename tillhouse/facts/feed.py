"""Fact feed configuration and the transformations shared by all feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import keep_first, keep_last, all_not_null
from tillhouse.operators.grouping import reduce_per_key

ARRIVAL_ORDER = ("ingested_at", "record_id")
LANDING_ARRIVAL_ORDER = ("landed_at", "file_path", "record_id")
KEY_TEXT = "key_text"


def arrival_order(df: DataFrame) -> Sequence[str]:
    """Return the columns that order bronze rows by arrival.

    Rows loaded from landed files are ordered by file landing time, so the order does not depend on how
    the files were split across runs. Other rows are ordered by ingestion time.
    """
    return LANDING_ARRIVAL_ORDER if "landed_at" in df.columns else ARRIVAL_ORDER


@dataclass(frozen=True)
class Feed:
    """Definition of a fact feed from landing to gold, shared by batch and streaming jobs."""

    name: str
    """Name of the feed's landing folder and of its table in each layer."""
    bronze_archive: str
    changes_archive: str
    columns: dict[str, str]
    """Expected header columns, in order, mapped to their bronze data types."""
    key: tuple[str, str]
    gold_key: tuple[str, str]
    silver_month: str | None
    """Column used to partition silver by month, so that a correction rewrites only one partition."""
    gold_month: str
    cleaning: Mapping[str, Callable[[Column], Column]]
    """Bronze-to-silver cleaning rule per column. Other columns pass through unchanged."""
    enrich: Callable[[DataFrame], DataFrame]
    """Transformation that adds the gold columns to silver rows."""
    gold_columns: tuple[str, ...]
    first_wins: bool = False
    """Whether deduplication keeps the first record per key rather than the last."""
    sequence_by: tuple[str, ...] = ()
    """Columns that order the versions of a key. Defaults to arrival order."""
    parse_key: Callable[[Column], Column] | None = None
    """Parser for the second key column, if it arrives as a string. The raw value is kept as ``key_text``."""
    repeat_columns: tuple[str, ...] = ()
    """A row is dropped as a duplicate if an earlier row has the same key and the same values in these columns."""

    def sequence(self, df: DataFrame) -> Sequence[str]:
        """Return the columns that order the versions of a key."""
        return self.sequence_by or arrival_order(df)

    def with_key(self, bronze_df: DataFrame) -> DataFrame:
        """Return all bronze rows with typed key columns."""
        if self.parse_key is None:
            return bronze_df
        raw_key = F.col(self.key[1])
        return bronze_df.withColumns(
            {KEY_TEXT: raw_key, self.key[1]: self.parse_key(raw_key)}
        )

    def accepted(self, bronze_df: DataFrame) -> DataFrame:
        """Return the bronze rows whose key columns are all non-null after parsing."""
        return self.with_key(bronze_df).filter(all_not_null(*self.key))

    def rejection_cause(self) -> Column:
        """Return the rejection reason for a missing or unparseable key, or null if the key is valid."""
        reasons = [F.when(F.col(name).isNull(), f"missing_{name}") for name in self.key]
        if self.parse_key is not None:
            reasons.append(
                F.when(
                    self.parse_key(F.col(self.key[1])).isNull(), f"bad_{self.key[1]}"
                )
            )
        return F.coalesce(*reasons)

    def candidates(self, bronze_df: DataFrame) -> DataFrame:
        """Return the accepted rows, excluding duplicates as defined by ``repeat_columns``."""
        return self._without_repeats(self.accepted(bronze_df))

    def _without_repeats(self, df: DataFrame) -> DataFrame:
        if not self.repeat_columns:
            return df
        return keep_first(df, [*self.key, *self.repeat_columns], self.sequence(df))

    def choose(self, candidates_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the first version if ``first_wins`` is set and the last otherwise."""
        deduplicate = keep_first if self.first_wins else keep_last
        return deduplicate(candidates_df, self.key, self.sequence(candidates_df))

    def survivors(self, bronze_df: DataFrame) -> DataFrame:
        """Return the accepted bronze rows deduplicated to one per key, before cleaning."""
        return reduce_per_key(
            self.accepted(bronze_df),
            self.key,
            lambda df: self.choose(self._without_repeats(df)),
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Apply the cleaning rules for the columns present in ``df``."""
        cleaned_columns = {
            name: rule(F.col(name))
            for name, rule in self.cleaning.items()
            if name in df.columns
        }
        return df.withColumns(cleaned_columns).drop(KEY_TEXT)

    def to_silver(self, bronze_df: DataFrame) -> DataFrame:
        """Return one cleaned row per key, including its lineage columns."""
        return self.clean(self.survivors(bronze_df))

    def to_gold(self, silver_df: DataFrame) -> DataFrame:
        """Enrich silver rows and select the gold columns."""
        return self.enrich(silver_df).selectExpr(*self.gold_columns)

    def to_fact(self, bronze_df: DataFrame) -> DataFrame:
        """Compute the gold fact table from bronze rows in one pass, without persisting any layer."""
        return self.to_gold(self.to_silver(bronze_df))
