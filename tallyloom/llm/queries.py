"""Corpus reports over a directory of Parquet tables. Each report runs one operator on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import quality
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.documents import store
from tallyloom.llm.jaccard import JoinSettings, similarity_groups
from tallyloom.llm.language import fit_language_model
from tallyloom.llm.line_chunks import remove_repeated_chunks
from tallyloom.llm.lm_scoring import score_documents
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.substrings import remove_repeated_substrings
from tallyloom.llm.tables import (
    limit_arrow_batches,
    read_documents,
    read_table,
    tokenizer_file,
)
from tallyloom.llm.token_files import read_token_files, write_token_files
from tallyloom.llm.tokens import TOKEN
from tallyloom.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from tallyloom.plans.scratch import scratch_path

FILE_END_ID = 1
PACKING_END_ID = 0

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks and return each text with its removal counts. Overlapping chunks count as one."""
    return remove_repeated_chunks(read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("removed_spans").cast("long").alias("n_removed_chunks"),
        _total_length("removed_spans").alias("n_removed_bytes"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter calibrated per language."""
    stats_df = store(
        quality.measure(read_documents(spark, data_dir)).select(
            "doc_id", "lang", "quality"
        ),
        "counts",
    )
    results = quality.calibrate(stats_df, read_table(spark, data_dir, "labels")).judge(
        stats_df
    )
    fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rule",
    )
    return results.select("doc_id", *(f"quality.{name}" for name in fields))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, folds=4)
    return (
        fit_language_model(docs.where(~is_held_out))
        .identify(docs)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            F.col("language.lang").alias("lang_pred"),
            "language.score",
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and match count at 85% Jaccard similarity of four-word shingles."""
    groups = similarity_groups(
        read_documents(spark, data_dir), JoinSettings(shingle_words=4, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of the remaining bytes."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained with a 10% holdout."""
    return score_documents(
        read_documents(spark, data_dir), _is_in_fold(0, folds=10), tokenizer_file()
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    limit_arrow_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    token_dir = write_token_files(
        docs, scratch_path(spark, "token-files"), tokenizer_file(), FILE_END_ID
    )
    return read_token_files(spark, token_dir).select(
        "doc_id",
        "start",
        (F.length("token_ids") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and URL filter result, using site rules first and the vocabulary as a fallback."""
    results = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES).select(
        "page_id", "url_check.*"
    )
    return results.withColumns(
        {name: F.array_join(name, ",") for name in ("strict_terms", "soft_terms")}
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, plus a count and hash of the matching item ids."""
    contamination = F.col("contamination")
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        contamination.n_words.alias("n_words"),
        contamination.n_hit.alias("n_hit"),
        F.size(contamination.item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(contamination.item_ids, ","), 256).alias("items_sha256"),
        contamination.contaminated.alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    return pack_documents(
        read_documents(spark, data_dir),
        tokenizer_file(),
        PACKING_END_ID,
        with_ids=False,
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of the ``doc_id`` string modulo ``folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
