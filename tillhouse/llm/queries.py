"""Named corpus queries over a directory containing ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.embedding_dedup import group_similar_vectors
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.jaccard_join import group_near_duplicates
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.mixing import schedule_mix, tempered_weights
from tillhouse.llm.packing import pack_by_retrieval
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.sources.archive import read_archive

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks from each document if they appear earlier in the corpus."""
    deduped = remove_repeated_chunks(
        read_archive(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn("n_chars", F.length("text").cast("long"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return per-document counts and a hash of the remaining bytes."""
    deduped = remove_repeated_substrings(
        read_archive(spark, data_dir, "documents"), min_bytes=200
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard similarity threshold of 0.9."""
    return group_near_duplicates(
        read_archive(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_archive(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_TOKENS`` and list each chunk with a checksum of its token ids."""
    chunks = pack_by_retrieval(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return chunks.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result, using cutoffs calibrated per language."""
    results = evaluate_quality(
        read_archive(spark, data_dir, "documents"),
        read_archive(spark, data_dir, "labels"),
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "guarantee",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    articles = extract_main_text(read_archive(spark, data_dir, "pages"))
    return articles.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "by_template",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that weights sources by the square root of their size."""
    docs = read_archive(spark, data_dir, "documents")
    return schedule_mix(docs, tempered_weights(docs))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_archive(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training for evaluation."""
    docs = read_archive(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at a cosine similarity threshold of 0.95."""
    return group_similar_vectors(
        read_archive(spark, data_dir, "embeddings"), threshold=0.95
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
