"""Tests for quality metrics against a pure Python reference, and for the thresholds' risk guarantee."""

from __future__ import annotations

import io
import math
import random
import re
from collections import Counter
from contextlib import redirect_stdout
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    sort_rows,
    prose,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    RiskPolicy,
    allowed_rejections,
    evaluate_quality,
    filter_by_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_text_with_symbols(rng: random.Random, symbol_count: int) -> str:
    return f"{prose(rng, 80)} {'#' * symbol_count}"


def test_edge_case_counts_match_python_reference(spark, chance):
    def make_repeated_text(filler_count: int) -> str:
        passage = random_words(chance, 25)
        return " ".join([*passage, *random_words(chance, filler_count), *passage])

    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\na b\n\n\n \n \na b\r\nA b\na b",
        "<#*$%&|> ab c a bc ab c",
        prose(chance, 49),
        prose(chance, 50),
        make_repeated_text(50),
        make_repeated_text(49),
        prose(chance, 60_000, "ab"),
        "spam " * 30_000,
    ]
    rows = [*enumerate(texts), (4, "x"), (None, texts[-3])]
    result_df = evaluate_quality(
        with_conflicting_columns(make_documents(spark, rows)),
        spark.createDataFrame([], LABELS_SCHEMA),
    )

    expected = [base_counts(*row) for row in rows]
    assert collect_sorted(result_df, *BASE_COLUMNS, "kept", "guarantee") == sort_rows(
        (*row, not row[-1], None) for row in expected
    )


@pytest.mark.parametrize(("risk", "level"), [("0.02", "0.002"), ("0.25", "0.05")])
def test_binomial_bound_is_exact(spark, risk, level):
    def compute_exact_bound(trials: int) -> int:
        p = Fraction(risk)
        pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(trials // 3 + 1)
        )
        return sum(cdf <= Fraction(level) for cdf in accumulate(pmf)) - 1

    sample_sizes = [0, 1, 10, 11, 307, 308, 1000]
    trials_df = spark.createDataFrame([(size,) for size in sample_sizes], "trials long")
    allowed_df = trials_df.select(
        "trials", allowed_rejections(F.col("trials"), float(risk), float(level))
    )
    assert collect_sorted(allowed_df) == [
        (size, compute_exact_bound(size)) for size in sample_sizes
    ]


def test_per_stratum_guarantee_holds_on_unlabelled_documents(
    spark, chance, without_broadcasts
):
    mean_symbols = {"prose": 5, "code": 100}
    doc_classes = [
        (stratum, i % 5 > 0) for stratum in mean_symbols for i in range(1500)
    ]
    rows = [
        (
            doc_id,
            make_text_with_symbols(
                chance,
                int(chance.gauss(mean_symbols[stratum] + (0 if is_good else 25), 8)),
            ),
            stratum,
        )
        for doc_id, (stratum, is_good) in enumerate(doc_classes)
    ]
    rows += [
        (-1, make_text_with_symbols(chance, 0), None),
        (-2, make_text_with_symbols(chance, 900), "rare"),
    ]
    labels = [
        (doc_id, int(is_good))
        for doc_id, (_, is_good) in enumerate(doc_classes)
        if doc_id % 2
    ]
    policy = RiskPolicy(risk=0.05, false_rejection_cost=0)
    result_df = evaluate_quality(
        make_documents(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        policy,
    )
    results_by_doc = {
        row.doc_id: (row.kept, row.guarantee) for row in result_df.collect()
    }

    def rejection_rate(*doc_class: object) -> float:
        unlabelled = [
            results_by_doc[doc_id]
            for doc_id in range(0, len(doc_classes), 2)
            if doc_classes[doc_id] == doc_class
        ]
        return unlabelled.count((False, "stratum")) / len(unlabelled)

    assert all(
        rejection_rate(stratum, True) <= policy.risk
        and rejection_rate(stratum, False) > 0.5
        for stratum in mean_symbols
    )
    assert (results_by_doc[-1], results_by_doc[-2]) == (
        (True, "pooled"),
        (False, "pooled"),
    )


def test_duplicate_and_null_labels_certify_no_threshold_and_filter_preserves_rows(
    spark, chance
):
    good_row = (1, make_text_with_symbols(chance, 0))
    bad_row = (2, make_text_with_symbols(chance, 500))
    docs = with_conflicting_columns(
        make_documents(spark, [*[good_row] * 600, bad_row, (3, None)])
    )
    labels_df = spark.createDataFrame(
        [*[(1, 1)] * 600, (1, 0), (2, 0), (3, None), (None, 1)], LABELS_SCHEMA
    )
    filtered_df = filter_by_quality(docs, labels_df)

    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == [*[good_row] * 600, bad_row]


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_query_counts_exactly_and_retains_good_documents_without_python_udfs(
    spark, large_archive
):
    result_df = queries.quality_rules(spark, large_archive)
    results_by_doc = {row.doc_id: row for row in result_df.collect()}
    expected = [
        base_counts(*row)
        for row in read_input_rows(large_archive, "documents", "doc_id", "text")
    ]
    assert sort_rows(
        result[: len(BASE_COLUMNS)] for result in results_by_doc.values()
    ) == sort_rows(expected)

    labels = read_input_rows(large_archive, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, results_by_doc[doc_id].kept)
        for doc_id, quality in labels
        if not results_by_doc[doc_id].base_failed
    )
    assert (
        confusion_matrix[1, False] <= RiskPolicy().risk * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[1, False]
    )
    with redirect_stdout(io.StringIO()) as plan:
        result_df.explain()
    assert not re.search("Python|Pandas|Arrow", plan.getvalue())
