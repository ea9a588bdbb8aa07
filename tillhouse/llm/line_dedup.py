"""Deduplication of multi-line passages using content-defined chunking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import DOC_KEY, select_with_key, nest_rows_with_key, let
from tillhouse.llm.execution import shuffle_hash_join, skew_join, stored


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate multi-line passages from ``text``, keeping the first occurrence in the corpus.

    Lines are split on ``\\n``. A chunk ends at each line where the rolling hash of the last ``window`` line hashes is
    lower than at the ``radius`` lines on either side. Boundaries depend only on nearby lines, so a passage is chunked
    the same way wherever it appears, averaging ``2 * radius + 1`` lines per chunk. Chunks with at least ``min_lines``
    non-blank lines are counted by fingerprint. So is every sliding window of ``min_lines`` non-blank lines, including
    blank lines between them, so that duplicates are removed in full regardless of chunk boundaries. Content is
    fetched and compared byte by byte only for repeated fingerprints. If a duplicate overlaps its first occurrence,
    as in a run of identical lines, only the lines after that occurrence are removed.

    Returns every input row with all its columns plus ``removed_lines``, overwriting any column of that name.
    Occurrences are ordered by ``doc_id`` (nulls last), then by line number. Texts that share an id are ordered by
    hash, and rows with the same id and text are treated as one document and get the same result.
    Null and empty texts are unchanged, a text with all its lines removed becomes empty, and long texts are chunked
    in full. Empty input yields an empty result.
    """
    if not (1 <= window <= 64 and radius >= 1 and min_lines >= 1):
        raise ValueError(
            "window must be from 1 to 64, and radius and min_lines at least 1"
        )
    texts = select_with_key(docs, "text")
    lines = F.split("text", "\n")
    chunks = stored(
        texts.select(
            *DOC_KEY,
            F.inline(
                let(
                    lines,
                    lambda doc_lines: _chunks(doc_lines, window, radius, min_lines),
                )
            ),
        )
    )
    duplicate_fingerprints = stored(
        chunks.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    candidates = _group_by_document(
        skew_join(chunks, duplicate_fingerprints, ["fingerprint"])
    )

    def with_content(doc_lines: Column) -> Column:
        return F.transform(
            "chunks",
            lambda chunk: chunk.withField("content", _chunk_text(doc_lines, chunk)),
        )

    chunk_texts = stored(
        shuffle_hash_join(texts, candidates, DOC_KEY, "inner").select(
            *DOC_KEY, F.inline(let(lines, with_content))
        )
    )
    position = F.struct(*DOC_KEY, "first", "last")
    originals = stored(
        chunk_texts.groupBy("content").agg(
            F.min(position).alias("original"), F.count("*").alias("count")
        )
    )
    duplicates = skew_join(chunk_texts, originals, ["content"]).filter(
        position != F.col("original")
    )
    is_same_doc = F.struct(*DOC_KEY) == F.struct(
        *(f"original.{name}" for name in DOC_KEY)
    )
    removal_start = F.greatest("first", F.when(is_same_doc, F.col("original.last") + 1))
    spans_to_remove = _group_by_document(duplicates.withColumn("first", removal_start))

    lines_to_remove = F.array_distinct(
        F.flatten(
            F.transform(
                "chunks", lambda chunk: F.sequence(chunk["first"], chunk["last"])
            )
        )
    )
    text = F.when(F.col("chunks").isNull(), F.col("row.text")).otherwise(
        _remove_lines(F.col("row.text"), lines_to_remove)
    )
    num_removed = F.coalesce(F.array_size(lines_to_remove), F.lit(0)).cast("long")
    updated_row = (
        F.col("row").withField("text", text).withField("removed_lines", num_removed)
    )
    return shuffle_hash_join(
        nest_rows_with_key(docs), spans_to_remove, DOC_KEY, "left"
    ).select(F.inline(F.array(updated_row)))


def fingerprint(content: Column) -> Column:
    """Hash chunk content for counting. A collision costs an extra comparison but never causes a removal."""
    return F.xxhash64(content)


def _chunks(lines: Column, window: int, radius: int, min_lines: int) -> Column:
    """Return removable chunks and windows as 1-based ``first`` and ``last`` line numbers plus a ``fingerprint``."""

    def build_chunks(boundaries: Column) -> Column:
        def build_chunk(end: Column, index: Column) -> Column:
            return F.struct(
                (F.coalesce(F.get(boundaries, index - 1), F.lit(0)) + 1).alias("first"),
                end.alias("last"),
            )

        return F.transform(boundaries, build_chunk)

    def exceeds_window(chunk: Column) -> Column:
        """Check that a chunk is larger than a window. One identical to a window would be double-counted."""
        has_non_blank_ends = _is_non_blank(
            F.get(lines, chunk["first"] - 1)
        ) & _is_non_blank(F.get(lines, chunk["last"] - 1))
        return F.size(
            F.filter(_chunk_lines(lines, chunk), _is_non_blank)
        ) >= min_lines + has_non_blank_ends.cast("int")

    rolling_hashes = let(
        F.transform(lines, lambda line: F.xxhash64(line)),
        lambda hashes: _rolling_hashes(hashes, window),
    )
    chunk_ends = F.array_append(
        let(rolling_hashes, lambda hashes: _local_minima(hashes, radius)), F.size(lines)
    )
    chunks = F.concat(
        F.filter(let(chunk_ends, build_chunks), exceeds_window),
        _windows(lines, min_lines),
    )
    return F.transform(
        chunks,
        lambda chunk: chunk.withField(
            "fingerprint", fingerprint(_chunk_text(lines, chunk))
        ),
    )


def _windows(lines: Column, min_lines: int) -> Column:
    """Return the ``first`` and ``last`` line numbers of each sliding window of ``min_lines`` non-blank lines."""

    def build_spans(line_numbers: Column) -> Column:
        def build_span(first: Column, index: Column) -> Column:
            return F.struct(
                first.alias("first"),
                F.get(line_numbers, index + min_lines - 1).alias("last"),
            )

        return F.filter(
            F.transform(line_numbers, build_span), lambda span: span["last"].isNotNull()
        )

    return let(
        F.array_compact(
            F.transform(
                lines, lambda line, index: F.when(_is_non_blank(line), index + 1)
            )
        ),
        build_spans,
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the last ``window`` line hashes at each line."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        value = F.coalesce(F.get(hashes, index - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    def hash_window(current_hash: Column, index: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(index, lag)),
            range(1, window),
            current_hash,
        )

    return F.transform(hashes, hash_window)


def _local_minima(hashes: Column, radius: int) -> Column:
    """Return the line numbers that end a chunk. Each leaves more than ``radius`` lines at both ends of the text."""

    def line_number_if_minimum(current_hash: Column, index: Column) -> Column:
        neighbor_min = F.least(
            *(
                F.get(hashes, index + offset)
                for offset in range(-radius, radius + 1)
                if offset
            )
        )
        return F.when(
            index.between(radius, F.size(hashes) - radius - 2)
            & (current_hash < neighbor_min),
            index + 1,
        )

    return F.array_compact(F.transform(hashes, line_number_if_minimum))


def _chunk_lines(lines: Column, chunk: Column) -> Column:
    """Look up a chunk's lines by index, since ``slice`` would copy all lines of the text for every chunk."""
    return F.transform(
        F.sequence(chunk["first"], chunk["last"]),
        lambda line_number: F.element_at(lines, line_number),
    )


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return F.array_join(_chunk_lines(lines, chunk), "\n")


def _group_by_document(chunks: DataFrame) -> DataFrame:
    return stored(
        chunks.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct("first", "last")).alias("chunks")
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(1), F.size(lines)), line_numbers)
        return F.array_join(
            F.transform(
                remaining, lambda line_number: F.element_at(lines, line_number)
            ),
            "\n",
        )

    return let(F.split(text, "\n"), join_remaining_lines)
