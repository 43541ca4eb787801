"""A word unigram model with additive smoothing, fitted on exact corpus counts.

Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most frequent
words are broadcast; these are the hot keys, so the join on the remaining words is small and not skewed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import lengths_to_offsets, segment_sums
from tallyloom.llm.documents import store
from tallyloom.llm.texts import (
    Words,
    slice_batches,
    list_array,
    struct_array,
    make_text_udf,
)

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 32

_SLICE_BYTES = 4 << 20
_SLICES_PER_AGGREGATION = 8
_PARTIAL_SCORE = pa.struct(
    {"n_words": pa.int64(), "gain": pa.float64(), "other_words": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class UnigramModel:
    """A token seen ``c`` times has probability ``(c + SMOOTHING) / (n_tokens + SMOOTHING * (n_distinct + 1))``."""

    frequent: Broadcast
    others: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> Self:
        """Fit the model by counting the tokens in every row. A null text contributes only an end-of-text token."""
        partial_counts_df = docs.select("text").mapInArrow(
            _count_words, "word string, times long"
        )
        counts_df = store(
            partial_counts_df.groupBy("word").agg(F.sum("times").alias("times")),
            "word-counts",
        )
        magnitude = F.length(F.bin("times"))
        histogram = sorted(
            counts_df.groupBy(magnitude).agg(F.count("*"), F.sum("times")).collect(),
            reverse=True,
        )
        magnitudes, word_counts, token_counts = (
            np.array(histogram, np.int64).reshape(-1, 3).T
        )
        magnitude_cutoff = int(
            magnitudes[np.cumsum(word_counts) > max_broadcast_words].max(initial=0)
        )
        is_frequent = (magnitude > magnitude_cutoff) & (
            F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
        )
        frequent_bc = docs.sparkSession.sparkContext.broadcast(
            counts_df.where(is_frequent).toArrow().combine_chunks()
        )
        n_texts = docs.count()
        n_tokens = int(token_counts.sum()) + n_texts
        n_distinct = int(word_counts.sum()) + (n_texts > 0)
        return cls(
            frequent_bc, counts_df.where(~is_frequent), n_texts, n_tokens, n_distinct
        )

    def tally(self, text: Column | str) -> Column:
        """Return a text's partial score from the broadcast words, and the words that :meth:`score` must look up."""
        frequent_bc = self.frequent

        def compute_partial_scores(texts: pa.Array) -> pa.Array:
            words = Words.of(pc.ascii_lower(texts))
            distinct_words, codes = words.encoded()
            indices = (
                pc.index_in(frequent_bc.value["word"], distinct_words)
                .fill_null(len(distinct_words))
                .to_numpy()
            )
            counts = np.bincount(
                indices,
                frequent_bc.value["times"].to_numpy(),
                minlength=len(distinct_words),
            )
            gains = np.log10(1 + counts / SMOOTHING)[codes]
            is_miss = gains == 0
            misses = list_array(
                lengths_to_offsets(segment_sums(is_miss, words.offsets)),
                distinct_words.take(codes[is_miss]),
            )
            return struct_array(
                _PARTIAL_SCORE, words.counts, segment_sums(gains, words.offsets), misses
            )

        return make_text_udf(compute_partial_scores, _PARTIAL_SCORE, _SLICE_BYTES)(text)

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and log10 ``base_score`` for rows with a unique ``key`` and a ``tally``."""
        matched_df = df.select(key, F.explode("tally.other_words").alias("word")).join(
            self.others, "word"
        )
        gain = F.sum(F.log10(1 + F.col("times") / SMOOTHING))
        matched_df = matched_df.groupBy(key).agg(
            F.count("*").alias("n_found"), gain.alias("other_gain")
        )
        n_tokens = F.col("tally.n_words") + 1
        oov_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        )
        partial_scores_df = df.select(
            key,
            n_tokens.alias("n_tokens"),
            (n_tokens - F.size("tally.other_words") - int(self.n_texts == 0)).alias(
                "n_known"
            ),
            (
                n_tokens * oov_log_prob
                + F.col("tally.gain")
                + math.log10(1 + self.n_texts / SMOOTHING)
            ).alias("base_score"),
        )
        return partial_scores_df.join(matched_df, key, "left").selectExpr(
            key,
            "n_tokens",
            "n_known + coalesce(n_found, 0) n_known",
            "base_score + coalesce(other_gain, 0) base_score",
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(counts)
            .group_by("word", use_threads=False)
            .aggregate([("times", "sum")])
        )
        return (
            totals.select(["word", "times_sum"])
            .rename_columns(["word", "times"])
            .to_batches()
        )

    buffered_counts = []
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        distinct_words, codes = Words.of(pc.ascii_lower(batch["text"])).encoded()
        buffered_counts.append(
            pa.record_batch({"word": distinct_words, "times": np.bincount(codes)})
        )
        if len(buffered_counts) == _SLICES_PER_AGGREGATION:
            yield from aggregate_counts(buffered_counts)
            buffered_counts = []
    if buffered_counts:
        yield from aggregate_counts(buffered_counts)
