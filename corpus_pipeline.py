"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Every stage except the last preserves its input columns. Empty input produces empty output.
Columns other than ``doc_id``, ``text``, ``lang`` and ``n_chars`` are passed through unchanged,
regardless of their names.

Usage: ``spark-submit --conf spark.checkpoint.dir=<shared> corpus_pipeline.py <tables> <output>``.
"""

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import quoted
from tallyloom.llm import quality
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.documents import store_with_cleanup
from tallyloom.llm.jaccard import drop_near_duplicates
from tallyloom.llm.line_chunks import remove_repeated_chunks
from tallyloom.llm.packing import assemble_sequences, pack_documents
from tallyloom.llm.queries import PACKING_END_ID
from tallyloom.llm.tables import prepare_documents, read_table, tokenizer_file
from tallyloom.session import SESSION_SETTINGS
from tallyloom.sources.versions import VersionStore

_CORE_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or calibrated per-language thresholds, including null or empty text."""
    metrics_df = quality.measure(_pack_extra_columns(docs))
    rules = quality.calibrate(metrics_df, read_table(spark, sf_dir, "labels"))
    return _restore_input_columns(docs, rules.judge(metrics_df).where("quality.kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence.

    Modified documents have ``n_chars`` recomputed, or are dropped if left blank.
    """
    deduped_df = remove_repeated_chunks(_pack_extra_columns(docs))
    is_changed = F.size("removed_spans") > 0
    filtered_df = deduped_df.where(~is_changed | _has_words(F.col("text")))
    return _restore_input_columns(
        docs,
        filtered_df.withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        ),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Documents without words are always kept."""
    return drop_near_duplicates(prepare_documents(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, leaving the rest unchanged."""
    contamination_df = find_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(
        docs, contamination_df.where("NOT contamination.contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its ``token_ids`` and position in a 2,048-token sequence."""
    return pack_documents(prepare_documents(docs), tokenizer_file(), PACKING_END_ID)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_with_cleanup(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and publish the sequences as a new version under ``output_uri``."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output_uri", help="folder to write the sequences under")
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus pipeline").config(
        map=SESSION_SETTINGS
    ).getOrCreate() as spark:
        VersionStore(spark, args.output_uri).publish(
            assemble_sequences(run(spark, args.data_dir))
        )


def _has_words(text: Column) -> Column:
    return text.rlike(r"\S")


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest non-core columns in a struct to avoid name collisions with columns added by operators."""
    extra_columns = [quoted(name) for name in docs.columns if name not in _CORE_COLUMNS]
    return prepare_documents(docs).select(
        *_CORE_COLUMNS, F.struct(*extra_columns).alias("extras")
    )


def _restore_input_columns(docs: DataFrame, processed_df: DataFrame) -> DataFrame:
    return processed_df.select(*_CORE_COLUMNS, "extras.*").select(
        *map(quoted, docs.columns)
    )


if __name__ == "__main__":
    main()
