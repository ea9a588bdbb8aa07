"""Language identification with a byte-level recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import gru
from tillhouse.llm.arrays import positions_within_groups, text_bytes
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.execution import map_slices, repartition_if_small

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Inference splits each text into consecutive sequences of the length used in training and runs them in batches.
SEQUENCE_BYTES = 64
SEQUENCES_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.Network

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over all its bytes."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        seq_counts = -(-sizes // SEQUENCE_BYTES)
        doc_indices = np.repeat(np.arange(len(sizes)), seq_counts)
        sequences, is_text = _padded_sequences(
            _sequence_view(data),
            offsets[doc_indices] + positions_within_groups(seq_counts) * SEQUENCE_BYTES,
            offsets[doc_indices + 1],
        )
        prob_sums = np.zeros((len(sizes), len(self.languages)))
        for start in range(0, len(doc_indices), SEQUENCES_PER_BATCH):
            batch_slice = slice(start, start + SEQUENCES_PER_BATCH)
            probs = self.network.probabilities(sequences[:, batch_slice])
            probs *= is_text[:, None, batch_slice].astype(np.float32)
            np.add.at(prob_sums, doc_indices[batch_slice], probs.sum(axis=0).T)
        return prob_sums / np.maximum(sizes, 1)[:, None]


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    sample_docs: int = 50_000,
    excerpt_chars: int = 1024,
    units: int = 8,
    steps: int = 250,
    batch_size: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a bounded sample of rows with a non-null ``lang`` and at least one letter in ``text``.

    Rows are sampled by hash, about ``docs_per_language`` per language and at most ``sample_docs`` in total. Each
    contributes an excerpt of ``excerpt_chars`` characters from a pseudo-random offset. Batches sample languages
    uniformly. The default ``units`` and ``steps`` suit a handful of languages; increase them for more. If there is no
    training data, the model only predicts ``UNDETERMINED``.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    excerpt_start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1) + 1
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(sample_docs)
    )
    # Rank rows by hash modulo the language's row count to avoid shuffling a whole language into one task.
    sample = (
        labelled.select(
            "lang",
            text_or_empty(),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        )
        .join(F.broadcast(lang_counts), "lang")
        .withColumn("rank", F.pmod(F.xxhash64("draw"), "count"))
        .filter(F.col("rank") < docs_per_language)
        .select(
            "lang",
            "rank",
            "draw",
            F.substring("text", excerpt_start.cast("int"), excerpt_chars).alias("text"),
        )
        .orderBy("rank", "draw")
        .limit(sample_docs)
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    rng = np.random.default_rng(seed)
    if not sample.num_rows:
        return LanguageModel((UNDETERMINED,), gru.Network.random(units, 1, rng))
    languages, first_indices, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = text_bytes(sample["text"].combine_chunks())
    view = _sequence_view(data)

    def sample_batch() -> gru.Batch:
        labels = rng.integers(len(languages), size=batch_size)
        rows = first_indices[labels] + rng.integers(counts[labels])
        starts = rng.integers(
            offsets[rows],
            np.maximum(offsets[rows + 1] - SEQUENCE_BYTES, offsets[rows]) + 1,
        )
        return gru.Batch(*_padded_sequences(view, starts, offsets[rows + 1]), labels)

    network = gru.Network.random(units, len(languages), rng)
    gru.train(network, sample_batch, steps)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language as the one with the highest mean per-byte probability.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (that mean) for every input row, including duplicates and null ids.
    Predictions use only ``text``, which is not truncated; other input columns are ignored. A text that is null or
    has no letters is labelled ``UNDETERMINED``, which always scores 0. Ties go to the language that sorts first.
    Empty input yields an empty result.
    """

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        probs = model.pooled(batch["text"])
        preds = np.where(
            probs.any(axis=1),
            np.array(model.languages, object)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(preds == UNDETERMINED, 0.0, probs.max(axis=1).clip(0, 1))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(preds, pa.string()),
                "score": scores,
            }
        )

    text = F.when(F.col("text").rlike(LETTER), F.col("text")).otherwise("")
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    )
    return map_slices(
        texts, "text", predict, "doc_id long, lang_pred string, score double"
    )


def _sequence_view(data: np.ndarray) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([data, np.zeros(SEQUENCE_BYTES, np.uint8)]), SEQUENCE_BYTES
    )


def _padded_sequences(
    view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte column per start offset, space-padded past the end of its text, and a non-padding mask."""
    is_text = np.arange(SEQUENCE_BYTES)[:, None] < ends - starts
    return (
        np.where(is_text, np.ascontiguousarray(view[starts].T), np.uint8(ord(" "))),
        is_text,
    )
