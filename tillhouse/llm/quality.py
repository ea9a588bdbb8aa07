"""Document quality rules with statistically calibrated cutoffs, using only built-in Spark expressions."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    DOC_KEY,
    select_with_key,
    nest_rows_with_key,
    let,
    text_or_empty,
)
from tillhouse.llm.execution import shuffle_hash_join, repartition_if_small, stored
from tillhouse.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
UPPERCASE_PATTERN = r"\p{Lu}"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule limits a ratio, given as (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Ratios and cutoffs are quantized to thousandths, so the candidate cutoffs are fixed independently of the labels.
RATIO_SCALE = 1000
UNKNOWN_STRATUM = "und"
_POSITION_BITS = 30


@dataclass(frozen=True)
class RiskPolicy:
    """Risk limits for cutoff calibration and the column to stratify by."""

    risk: float = 0.02
    """Maximum fraction of a stratum's good documents that a single rule may reject."""
    confidence: float = 0.95
    """Probability that the risk bound holds for all rules and strata simultaneously."""
    false_rejection_cost: float = 20.0
    """Cost of rejecting a good document relative to accepting a bad one, used to rank the certified cutoffs."""
    stratum: str = "lang"

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "risk must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Compute quality metrics and flag documents that fail a base rule or exceed a cutoff for their stratum.

    The base rules require at least ``MIN_WORDS`` words, with at most ``MAX_REPEAT_PERCENT`` percent of them in
    repeated trigrams. Cutoffs come from ``calibrate_cutoffs``, using ``labels`` (``doc_id``, ``quality`` 1 or 0) as
    the holdout set. A stratum with too few labels for its own guarantee falls back to the pooled cutoffs.

    Returns one row per input row with ``doc_id``, ``stratum``, the counts from ``compute_quality_metrics``,
    ``base_failed``, ``failed_rules``, ``kept`` and ``guarantee``. The guarantee is ``stratum``, ``pooled``, or null
    if even the pooled sample is too small and only the base rules apply. Other input columns are ignored.

    Null and empty texts have no words and fail, long texts are not truncated, and a ratio equal to its cutoff
    passes. A null stratum becomes ``UNKNOWN_STRATUM``. Rows with a null id or label are treated as unlabelled.
    Duplicate rows get the same result and count once in the holdout set. If labels conflict, the positive label
    takes precedence. Empty input returns an empty DataFrame.
    """
    return _apply_quality_rules(docs, labels, policy).drop(*DOC_KEY)


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns regardless of name."""
    join_keys = [*DOC_KEY, "stratum"]
    rejected = stored(
        _apply_quality_rules(docs, labels, policy)
        .filter(~F.col("kept"))
        .select(*join_keys)
        .distinct()
    )
    return shuffle_hash_join(
        nest_rows_with_key(docs, _stratum(policy.stratum)),
        rejected,
        join_keys,
        "left_anti",
    ).select("row.*")


def compute_quality_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute and materialize the per-row counts used by the quality rules, then add ``base_failed``."""
    texts = repartition_if_small(
        select_with_key(docs, "doc_id", _stratum(stratum_col), text_or_empty())
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = texts.withColumns(
        {"words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), "lines": lines}
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), F.col("marks")),
        "n_lines": F.size("lines"),
        "n_non_letters": F.regexp_count("text", F.lit(NON_LETTER_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(UPPERCASE_PATTERN)),
    }
    metrics = stored(
        parsed.withColumn("marks", _sorted_trigram_keys(F.col("words"))).select(
            *DOC_KEY,
            "doc_id",
            "stratum",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` (null for pooled) and ``rule``, using documents that pass the base rules.

    A cutoff is certified if an exact binomial test rules out a false rejection rate above ``policy.risk``. The
    significance level is split equally across all strata and rules (Bonferroni correction). No further correction
    is needed within a rule, since a stricter cutoff passes only if every looser one does (fixed-sequence testing).
    The certified cutoff that best separates the labels is selected, at the midpoint between two observed ratios.
    """
    ground_truth = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    holdout = (
        metrics.filter(~F.col("base_failed")).join(ground_truth, "doc_id").distinct()
    )
    is_good = F.col("quality") > 0
    histogram = stored(
        holdout.select(
            "stratum", "quality", F.explode(_rule_ratios()).alias("rule", "share")
        )
        .withColumn("stratum", F.explode(F.array("stratum", F.lit(None))))
        .groupBy("stratum", "rule", "share")
        .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
    )
    tests = histogram.groupBy("stratum", "rule").agg(
        F.sum("good").alias("good_labels"),
        F.collect_list(F.struct("share", "good", "bad")).alias("cells"),
    )
    alpha = (1 - policy.confidence) / max(tests.count(), 1)
    window_spec = Window.partitionBy("stratum", "rule").orderBy(F.desc("share"))
    cutoffs = (
        tests.withColumn(
            "allowed", allowed_rejections(F.col("good_labels"), policy.risk, alpha)
        )
        .select("stratum", "rule", "good_labels", "allowed", F.inline("cells"))
        .withColumns(
            {
                "cutoff": F.coalesce(
                    F.floor((F.col("share") + F.lag("share").over(window_spec)) / 2),
                    F.lit(RATIO_SCALE),
                ),
                "good_rejected": F.sum("good").over(window_spec) - F.col("good"),
                "bad_rejected": F.sum("bad").over(window_spec) - F.col("bad"),
            }
        )
    )
    gain = F.col("bad_rejected") - policy.false_rejection_cost * F.col("good_rejected")
    best = F.max_by(
        F.struct("cutoff", "good_labels", "good_rejected", "bad_rejected"),
        F.struct(gain, "cutoff"),
    )
    certified = cutoffs.filter(F.col("good_rejected") <= F.col("allowed"))
    return (
        certified.groupBy("stratum", "rule")
        .agg(best.alias("chosen"))
        .select("stratum", "rule", "chosen.*")
    )


def allowed_rejections(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if none. Requires ``alpha`` < 0.5."""

    def make_state(log_pmf: Column, cdf: Column, allowed: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_mass"),
            cdf.alias("tail"),
            allowed.cast("long").alias("allowed"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + F.exp(acc["log_mass"])
        log_pmf = (
            acc["log_mass"]
            + F.log((trials - k) / (k + 1))
            + math.log(risk / (1 - risk))
        )
        return make_state(
            log_pmf, cdf, F.when(cdf <= alpha, k).otherwise(acc["allowed"])
        )

    initial_state = make_state(trials * math.log1p(-risk), F.lit(0.0), F.lit(-1))
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * risk)), initial_state, add_term
    )["allowed"]


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    metrics = compute_quality_metrics(docs, policy.stratum)
    cutoff_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", "cutoff"))
    ).alias("own")
    cutoffs = stored(
        calibrate_cutoffs(metrics, labels, policy)
        .groupBy("stratum")
        .agg(cutoff_by_rule)
    )
    pooled_row = cutoffs.filter(F.col("stratum").isNull()).first()
    pooled_cutoffs = pooled_row["own"] if pooled_row else {}
    failed_rules = (
        F.when(
            _rule_ratio(rule)
            > F.coalesce(
                F.col("own")[rule], F.lit(pooled_cutoffs.get(rule, RATIO_SCALE))
            ),
            rule,
        )
        for rule in RULES
    )
    guarantee = F.when(F.col("own").isNotNull(), "stratum").when(
        F.lit(bool(pooled_cutoffs)), "pooled"
    )
    return (
        lookup_join(metrics, cutoffs, ["stratum"])
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .select(*metrics.columns, "failed_rules", guarantee.alias("guarantee"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _stratum(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(UNKNOWN_STRATUM)).alias(
        "stratum"
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.ceil(F.try_divide(F.col(numerator) * RATIO_SCALE, denominator))


def _rule_ratios() -> Column:
    return F.map_from_arrays(F.lit(list(RULES)), F.array(*map(_rule_ratio, RULES)))


def _trigram_at(words: Column, position: Column) -> list[Column]:
    return [words[position], words[position + 1], words[position + 2]]


def _sorted_trigram_keys(words: Column) -> Column:
    """Pack each trigram's hash (high bits) and position (low bits) into a key, and sort to group equal trigrams."""

    def encode_key(position: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*_trigram_at(words, position)), _POSITION_BITS)
            + position
        )

    trigram_keys = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_key)
    )
    return F.when(F.size(words) > 3, trigram_keys).otherwise(F.array())


def _count_repeated_words(words: Column, trigram_keys: Column) -> Column:
    """Count the words covered by repeated trigrams. Hash matches are compared by text to rule out collisions."""

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_trigram_at(words, position)).alias("text"),
            position.alias("at"),
        )

    candidates = F.transform(
        _filter_duplicate_keys(
            trigram_keys, lambda key: F.shiftright(key, _POSITION_BITS)
        ),
        decode_key,
    )
    repeated = let(
        F.sort_array(candidates),
        lambda trigrams: _filter_duplicate_keys(
            trigrams, lambda trigram: trigram["text"]
        ),
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeated["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
    )


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array whose key matches that of an adjacent element."""

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(F.get(sorted_array, index - 1))) | (
            key(item) == key(F.get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)
