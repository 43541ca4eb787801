"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard, and searches it
for every n-gram of every benchmark item. Matching is exact, and documents are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    spans_to_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    true_spans,
)
from tallyloom.llm.documents import open_location
from tallyloom.llm.fm_index import FmIndex
from tallyloom.llm.texts import (
    SPANS,
    Words,
    slice_batches,
    remove_spans,
    list_array,
    struct_array,
    make_text_udf,
)
from tallyloom.plans.lookup import Lookup

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 2 << 20

_DOCUMENT_END, _FIRST_WORD = 1, 2
_CONTAMINATION = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": SPANS,
        "contaminated": pa.bool_(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``contamination`` struct: ``n_words``, ``n_hit``, ``item_ids``, byte ``spans`` and ``contaminated``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Each benchmark
    item is split into n-grams of ``window`` words; a shorter item forms a single n-gram. A word is a hit
    if any n-gram match covers it, and ``spans`` are the merged runs of hit words. A document is
    contaminated if it has hits and they make up at least ``min_hit_percent`` of its words.

    Null and empty texts in either input have no words, and matches never cross document boundaries.
    ``item_ids`` are distinct strings in ascending order; an item with a null id produces hits but is not
    listed. A document larger than ``shard_bytes`` is indexed without being split.
    """
    read_items = _make_benchmark_reader(benchmark)

    def scan_shard(texts: pa.Array) -> pa.Array:
        shard = _Shard(texts)
        item_ids: list[set[str]] = [set() for _ in range(len(texts))]
        for batch in slice_batches(read_items(), "text"):
            batch_ids = batch["item_id"].to_pylist()
            for doc_idx, item_idx in zip(*shard.mark_windows(batch["text"], window)):
                item_ids[doc_idx].add(batch_ids[item_idx])
        n_words = shard.words.counts
        n_hit = segment_sums(shard.is_hit, shard.offsets)
        is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)
        sorted_item_ids = [sorted(ids - {None}) for ids in item_ids]
        return struct_array(
            _CONTAMINATION,
            n_words,
            n_hit,
            sorted_item_ids,
            shard.hit_spans(),
            is_contaminated,
        )

    return docs.withColumn(
        "contamination", make_text_udf(scan_shard, _CONTAMINATION, shard_bytes)("text")
    )


def remove_contaminated_spans(docs: DataFrame) -> DataFrame:
    """Remove the spans detected by :func:`find_contamination` from the ``text`` column."""
    return docs.withColumn(
        "text", remove_spans("text", "contamination.spans").cast("string")
    )


def _make_benchmark_reader(
    benchmark: DataFrame,
) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a batch reader for tasks. Small benchmarks are broadcast; others stream from a scratch table."""
    items = Lookup.measure(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    )
    if items.is_small:
        broadcast_items = benchmark.sparkSession.sparkContext.broadcast(
            items.table.toArrow().combine_chunks()
        )
        return lambda: broadcast_items.value.to_batches()
    files = [unquote(file) for file in items.table.inputFiles()]

    def read_batches() -> Iterator[pa.RecordBatch]:
        for filesystem, path in map(open_location, files):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(batch_size=4096, use_threads=False)

    return read_batches


def _words(texts: pa.Array) -> Words:
    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)

    return Words.of(pc.ascii_lower(texts), is_word_byte)


class _Shard:
    """An FM-index over the concatenated words of a batch of documents, with a separator after each document."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = _words(texts)
        self.vocabulary, codes = self.words.encoded()
        self.index = FmIndex(
            np.insert(codes + _FIRST_WORD, self.words.offsets[1:], _DOCUMENT_END)
        )
        self.offsets = lengths_to_offsets(self.words.counts + 1)
        self.is_hit = np.zeros(self.offsets[-1], bool)

    def mark_windows(
        self, items: pa.Array, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark all occurrences of the items' n-grams and return the matching (document, item) index pairs."""
        words = _words(items)
        item_vocab, codes = words.encoded()
        symbols = (
            pc.add(pc.index_in(item_vocab, self.vocabulary), _FIRST_WORD)
            .fill_null(0)
            .to_numpy()[codes]
        )
        widths = np.minimum(words.counts, window)
        n_windows = (words.counts - widths + 1) * (widths > 0)
        item_idx = segment_ids(n_windows)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        low, high = self.index.search(symbols, starts, starts + widths[item_idx])
        matches = np.flatnonzero(low < high)

        # Items may share an n-gram, so deduplicate to locate each one only once.
        ngrams = np.stack(
            [low[matches], (high - low)[matches], widths[item_idx[matches]]]
        )
        (first_rows, counts, ngram_widths), match_to_ngram = np.unique(
            ngrams, axis=1, return_inverse=True
        )
        ngram_idx = segment_ids(counts)
        positions = self.index.locate(concat_ranges(first_rows, counts))
        self.is_hit |= spans_to_mask(
            positions, positions + ngram_widths[ngram_idx], len(self.is_hit)
        )

        doc_ngrams, hit_docs = _distinct_pairs(ngram_idx, self._document_at(positions))
        item_ngrams, hit_items = _distinct_pairs(
            match_to_ngram.ravel(), item_idx[matches]
        )
        bounds = np.searchsorted(item_ngrams, np.arange(len(counts) + 1))
        n_items = np.diff(bounds)[doc_ngrams]
        return _distinct_pairs(
            np.repeat(hit_docs, n_items),
            hit_items[concat_ranges(bounds[doc_ngrams], n_items)],
        )

    def hit_spans(self) -> pa.ListArray:
        """Return the byte range of each run of consecutive hit words, grouped by document."""
        starts, ends = true_spans(self.is_hit)
        doc_idx = self._document_at(starts)
        doc_offsets = self.words.byte_offsets[doc_idx]
        byte_starts = self.words.starts[starts - doc_idx]
        byte_ends = self.words.ends[ends - 1 - doc_idx]
        spans = struct_array(
            SPANS.value_type, byte_starts - doc_offsets, byte_ends - doc_offsets
        )
        return list_array(np.searchsorted(starts, self.offsets), spans)

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.sort(np.unique(first << 32 | second)), 1 << 32)
