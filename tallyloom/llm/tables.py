"""Read the corpus tables and resolve tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.partitioning import repartition_small_scan
from tallyloom.sources import storage

WORD_TOKENIZER = "word_bpe_49k.json"
ARROW_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and apply :func:`prepare_documents`."""
    return prepare_documents(read_table(spark, data_dir, "documents"))


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size and repartition the scan only if it would leave cores idle."""
    limit_arrow_batches(docs.sparkSession)
    return repartition_small_scan(docs, "doc_id", tasks_per_core=1)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes.

    Every task holds several copies of a batch outside the JVM heap, and Spark's default is 64 MB.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def tokenizer_file(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
