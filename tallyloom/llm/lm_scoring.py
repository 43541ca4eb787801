"""Document scoring with a self-attention language model trained on the corpus itself.

Texts are tokenised once and materialised. Training is a single epoch over all training tokens:
the texts are split into rounds, each round's shards train in parallel from the same weights, and
their results are averaged. Scoring takes one more pass and does not shuffle any tokens.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.attention import Architecture, AttentionModel, iter_window_batches
from tallyloom.llm.averaging import train_round
from tallyloom.llm.documents import store
from tallyloom.llm.output_tree import OutputTree
from tallyloom.llm.texts import (
    slice_batches,
    binary_array,
    flat_values,
    slice_bounds,
    make_text_udf,
)
from tallyloom.llm.tokens import ENCODING_SLICE_BYTES, SharedTokenizer
from tallyloom.llm.unigrams import SMOOTHING, UnigramModel

_SCORING_BATCH_TOKENS = 16_384


@dataclass(frozen=True)
class ScoringSettings:
    """Model architecture and training hyperparameters. A larger corpus uses more shards with the same settings."""

    architecture: Architecture = Architecture()
    rounds: int = 4
    shard_tokens: int = 2_000_000
    batch_tokens: int = 4096
    learning_rate: float = 0.2


def score_documents(
    docs: DataFrame,
    is_held_out: Column,
    tokenizer_path: str,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Train on the rows that are not held out, then score every row.

    Returns ``doc_id``, ``held_out``, the word unigram baseline (``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score``), the attention model's log10 probability ``score`` of the text's
    subwords plus one end-of-text token, and their count ``n_subwords``.

    Null texts are treated as empty, so only the end token is scored. Long texts are not truncated. Duplicate
    rows are all counted and returned, and rows where ``is_held_out`` is null are used for training. Without
    training data, all subwords are equally likely. Other columns are ignored.
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce(is_held_out, F.lit(False)).alias("held_out")
    )
    baseline = UnigramModel.fit(docs.where("NOT held_out"))
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    end_id = tokenizer.vocabulary_size
    dtype = np.min_scalar_type(end_id)

    def encode(texts: pa.Array) -> pa.Array:
        offsets, ids = tokenizer.encode(texts, end_id)
        return binary_array(offsets, ids.astype(dtype))

    subwords = make_text_udf(encode, pa.binary(), ENCODING_SLICE_BYTES)("text")
    encoded = docs.select(
        "doc_id",
        "held_out",
        baseline.tally("text").alias("tally"),
        subwords.alias("ids"),
    )
    derived_columns = {
        "row_no": F.monotonically_increasing_id(),
        "n_subwords": (F.length("ids") / dtype.itemsize).cast("long"),
        "draw": F.xxhash64("doc_id", "ids"),
    }
    encoded = store(encoded.withColumns(derived_columns), "subwords")

    score_udf = _train_scorer(
        encoded.where("NOT held_out"), end_id + 1, dtype, settings
    )
    scored = encoded.select(
        "row_no", "doc_id", "held_out", "n_subwords", score_udf("ids").alias("score")
    )
    return scored.join(baseline.score(encoded, "row_no"), "row_no").select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "n_subwords"),
    )


def _train_scorer(
    train_df: DataFrame, n_ids: int, dtype: np.dtype, settings: ScoringSettings
) -> Callable[[str], Column]:
    """Train the model and return a UDF that scores a column of token ids."""
    sc = train_df.sparkSession.sparkContext
    architecture = settings.architecture
    counts = _count_token_ids(train_df, n_ids, dtype)
    tree_bc = sc.broadcast(vars(OutputTree.from_counts(counts + SMOOTHING)))

    def train_shard(state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        model = AttentionModel(architecture, OutputTree(**tree_bc.value), state)
        for batch in slice_batches(batches, "ids"):
            for windows in iter_window_batches(
                *flat_values(batch["ids"], dtype),
                architecture.stride,
                settings.batch_tokens,
            ):
                model.learn(windows, settings.learning_rate)

    state = AttentionModel(architecture, OutputTree(**tree_bc.value)).state
    n_shards = max(math.ceil(counts.sum() / settings.rounds / settings.shard_tokens), 1)
    for round_index in range(settings.rounds):
        texts = train_df.where(
            F.pmod("draw", F.lit(settings.rounds)) == round_index
        ).select("draw", "ids")
        state = train_round(texts, F.xxhash64("draw"), n_shards, state, train_shard)
    state_bc = sc.broadcast(state)

    def score(ids: pa.Array) -> pa.Array:
        model = AttentionModel(
            architecture, OutputTree(**tree_bc.value), state_bc.value
        )
        scores = np.zeros(len(ids))
        for start, length in slice_bounds(ids):
            texts = flat_values(ids.slice(start, length), dtype)
            for windows in iter_window_batches(
                *texts, architecture.stride, _SCORING_BATCH_TOKENS
            ):
                np.add.at(
                    scores,
                    start + windows.text,
                    model.log_probabilities(windows).sum(axis=1),
                )
        return pa.array(scores / math.log(10))

    return F.arrow_udf(score, "double")


def _count_token_ids(train_df: DataFrame, n_ids: int, dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(flat_values(batch["ids"], dtype)[1], minlength=n_ids)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts = train_df.select("ids").mapInArrow(
        count_partition, "id long, times long"
    )
    ids, total_counts = partial_counts.groupBy("id").sum("times").toArrow().columns
    return np.bincount(ids.to_numpy(), total_counts.to_numpy(), minlength=n_ids)
