"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import DOC_KEY, select_with_key, nest_rows_with_key
from tillhouse.llm.execution import shuffle_hash_join, stored
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranking import running_totals

# The schedule repeats with a period equal to the sum of the weights. One period is precomputed and broadcast.
MAX_PERIOD = 1_000_000
# Weights are integers, so their total must grow with the number of sources to preserve the proportions.
LEAST_PARTS, PARTS_PER_SOURCE = 10_000, 100

Weights = Mapping[str | None, int]


@dataclass(frozen=True)
class MixPolicy:
    """Settings for how sources are split into blocks and when the mix ends."""

    size: str | None = None
    """The column holding each document's size, such as a token count. If unset, every document has size 1."""
    block_size: int = 8
    """Block capacity, in units of ``size``. A document belongs to the block in which it starts."""
    tolerance: float = 0.01
    """The mix ends once exhausted sources account for more than this fraction of the total weight."""
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_size < 1 or not 0 <= self.tolerance < 1:
            raise ValueError(
                "block_size must be positive and tolerance from 0 to under 1"
            )


def tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    parts: int | None = None,
    size: str | None = None,
) -> Weights:
    """Compute integer weights proportional to each source's row count, or total ``size``, raised to ``exponent``.

    An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. Every weight is at least 1,
    and null is treated as a separate source. The weights sum to roughly ``parts``, which by default grows with the
    number of sources, up to ``MAX_PERIOD``.
    """
    totals = docs.groupBy("source").agg(F.sum(_row_size(size))).take(MAX_PERIOD + 1)
    if len(totals) > MAX_PERIOD:
        raise ValueError(
            f"there are more sources than the {MAX_PERIOD} slots of a period"
        )
    parts = parts or min(
        max(LEAST_PARTS, PARTS_PER_SOURCE * len(totals)), MAX_PERIOD - len(totals)
    )
    normalizer = sum(sorted(total**exponent for _, total in totals))
    return {
        source: max(1, round(parts * total**exponent / normalizer))
        for source, total in totals
    }


def schedule_mix(
    docs: DataFrame, weights: Weights, policy: MixPolicy = MixPolicy()
) -> DataFrame:
    """Interleave the sources so that each always deviates from its target share by less than one block.

    Each source is shuffled and split into blocks. For a source with share w, block j is released at slot floor(j / w)
    and is due before slot ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline.
    An exhausted source's slots stay empty until the mix ends, so a negligible source cannot end it early.

    Returns each document's ``doc_id``, ``source``, target ``weight``, ``block``, offset in the block (``place``),
    ``release``, ``deadline``, ``slot`` and ``selected`` (whether it is scheduled before the mix ends). Other input
    columns are ignored. Sources without a positive weight are not selected and have null release, deadline and slot.
    Null is treated as a separate source, null ids are preserved, and null, empty or long texts get no special
    handling. Sizes that are null or below 1 count as 1. Rows are deduplicated on id, text and source. Deadline ties
    are broken by source name. Empty input produces empty output.
    """
    return _build_schedule(docs, weights, policy).drop(*DOC_KEY)


def mix_documents(
    docs: DataFrame, weights: Weights, policy: MixPolicy = MixPolicy()
) -> DataFrame:
    """Return the rows selected by ``schedule_mix``, preserving all input columns regardless of their names."""
    source_key = F.struct("source").alias("nullable_source")
    keys = stored(
        _build_schedule(docs, weights, policy)
        .filter("selected")
        .select(*DOC_KEY, source_key)
    )
    return shuffle_hash_join(
        nest_rows_with_key(docs, source_key), keys, keys.columns, "left_semi"
    ).select("row.*")


def plan_period(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one period, using earliest-deadline-first scheduling."""
    period = sum(weights)
    slots: list[list[int]] = [[] for _ in weights]
    pending = [(0, source) for source in range(len(weights))]
    released: list[tuple[int, int]] = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source = heappop(pending)
            deadline = -(-(len(slots[source]) + 1) * period // weights[source])
            heappush(released, (deadline, source))
        _, source = heappop(released)
        slots[source].append(slot)
        heappush(pending, (len(slots[source]) * period // weights[source], source))
    return slots


def _build_schedule(docs: DataFrame, weights: Weights, policy: MixPolicy) -> DataFrame:
    period = sum(weights.values())
    if min(weights.values(), default=0) < 0 or period > MAX_PERIOD:
        raise ValueError(
            f"weights must not be negative, nor add up to more than {MAX_PERIOD}"
        )
    sources = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is None, name),
    )
    slots = dict(zip(sources, plan_period([weights[name] for name in sources])))
    plan = F.broadcast(
        docs.sparkSession.createDataFrame(
            list(slots.items()), "source string, turns array<int>"
        )
    )

    # Rank within range partitions of each source, so a skewed source is still distributed across all tasks.
    doc_sizes = select_with_key(
        docs, "doc_id", "source", _row_size(policy.size).alias("amount")
    )
    deduplicated = stored(
        doc_sizes.groupBy(*DOC_KEY, "doc_id", "source").agg(
            F.max("amount").alias("amount")
        )
    )
    with_sort_key = deduplicated.withColumn(
        "draw", F.xxhash64(F.lit(policy.seed), *DOC_KEY)
    )
    ranked = running_totals(with_sort_key, ["source"], ["draw", *DOC_KEY], ["amount"])
    totals = dict(
        join_null_safe(deduplicated, plan, ["source"])
        .groupBy("source")
        .sum("amount")
        .collect()
    )
    end = _end_of_mix(
        slots,
        {name: -(-totals.get(name, 0) // policy.block_size) for name in sources},
        policy.tolerance,
    )

    block = F.col("block")
    weight = F.array_size("turns")
    slot = (
        _int_divide(block, weight) * period
        + F.col("turns")[(block % weight).cast("int")]
    )
    return (
        join_null_safe(ranked, plan, ["source"], "left")
        .withColumn(
            "block", _int_divide(F.col("amount_before"), F.lit(policy.block_size))
        )
        .select(
            *DOC_KEY,
            "doc_id",
            "source",
            F.coalesce(weight / max(period, 1), F.lit(0.0)).alias("weight"),
            "block",
            (F.col("amount_before") % policy.block_size).alias("place"),
            _int_divide(block * period, weight).alias("release"),
            _int_divide((block + 1) * period + weight - 1, weight).alias("deadline"),
            slot.alias("slot"),
            F.coalesce(slot < end, F.lit(False)).alias("selected"),
        )
    )


def _end_of_mix(
    slots: Mapping[str | None, list[int]],
    block_counts: Mapping[str | None, int],
    tolerance: float,
) -> int:
    """Return the first slot at which exhausted sources account for more than ``tolerance`` of the total weight."""
    period = sum(map(len, slots.values()))
    exhaustion_points = []
    for source, source_slots in slots.items():
        cycle, slot_index = divmod(block_counts[source], len(source_slots))
        exhaustion_points.append(
            (cycle * period + source_slots[slot_index], len(source_slots))
        )
    exhausted_weight = 0
    for slot, weight in sorted(exhaustion_points):
        exhausted_weight += weight
        if exhausted_weight > tolerance * period:
            return slot
    return 0


def _row_size(size_col: str | None) -> Column:
    return F.greatest(F.col(size_col).cast("long"), F.lit(1)) if size_col else F.lit(1)


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
