"""Deduplication of repeated blocks of lines across a corpus.

Every non-blank line starts one chunk and ends another, each as short as the limits allow. Chunks
overlap and depend only on their own lines, so they fully cover a repeated passage at any
offset. Fingerprints identify candidate duplicates, which are confirmed by comparing their bytes.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.documents import (
    KEY,
    attach,
    join_skewed_aggregate,
    select_keyed_texts,
    store,
)
from tallyloom.llm.texts import slice_batches, remove_spans

_CHUNK_SCHEMA = (
    "doc_id long, text_hash int, start int, end int, size int, fingerprint long"
)


@dataclass(frozen=True)
class ChunkSettings:
    """Chunk size limits. Duplicates shorter than ``min_lines`` or ``min_bytes`` are never removed.

    Blank lines are included in a chunk but do not count towards ``min_lines``.
    """

    min_lines: int = 2
    min_bytes: int = 32

    def chunks(self, content: bytes) -> list[tuple[int, int]]:
        """Return each chunk's byte range, excluding its trailing newline. Starts and ends are both sorted.

        Extra first and last chunks include leading and trailing blank lines, so a full duplicate is removed entirely.
        """
        starts, ends, start = [], [], 0
        for line in content.split(b"\n"):
            if line and not line.isspace():
                starts.append(start)
                ends.append(start + len(line))
            start += len(line) + 1
        text_end = len(content) - content.endswith(b"\n")
        if len(starts) < self.min_lines or text_end < self.min_bytes:
            return []

        chunks = set()
        for line_index, (start, end) in enumerate(zip(starts, ends)):
            last = max(
                line_index + self.min_lines - 1,
                bisect_left(ends, start + self.min_bytes),
            )
            if last < len(ends):
                chunks.add((start, ends[last]))
            first = min(
                line_index - self.min_lines + 1,
                bisect_right(starts, end - self.min_bytes) - 1,
            )
            if first >= 0:
                chunks.add((starts[first], end))
        boundary_chunks = (
            {(0, min(chunks)[1]), (max(chunks)[0], text_end)}
            if chunks
            else {(0, text_end)}
        )
        return sorted(chunks | boundary_chunks)

    def fingerprint(self, chunk: bytes) -> int:
        """Return a signed 64-bit hash of the chunk."""
        return xxhash.xxh3_64_intdigest(chunk) - (1 << 63)


def remove_repeated_chunks(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Remove every chunk that exactly duplicates an earlier one from ``text``, and add ``removed_spans``.

    Chunks are ordered by document id, then offset. A line and its newline are removed if any duplicate
    chunk contains it, so the first occurrence of every line is kept. ``removed_spans`` are sorted, disjoint
    byte ranges of the input text, with overlapping chunks merged. Null, empty and single-line texts
    are unchanged, and a duplicate of a whole document becomes empty. Rows with the same id and text are
    treated as one document and are not deduplicated against each other.
    """
    with_spans = attach(
        docs,
        _find_duplicate_chunks(docs.select("doc_id", "text"), settings),
        "removed_spans",
    )
    return with_spans.withColumns(
        {
            "text": remove_spans("text", "removed_spans").cast("string"),
            "removed_spans": F.coalesce("removed_spans", F.array()),
        }
    )


def _find_duplicate_chunks(texts: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Return the merged spans of duplicate chunks per document, excluding each chunk's first occurrence.

    The result is not materialised, so extracting the bytes and removing the spans can share one shuffle.
    """
    chunks = store(
        _fingerprint_chunks(select_keyed_texts(texts), settings), "line-chunks"
    )
    repeated_fingerprints = chunks.groupBy("fingerprint").count().where("count > 1")
    candidates = store(
        join_skewed_aggregate(
            chunks, repeated_fingerprints, "fingerprint", "left_semi"
        ),
        "suspect-chunks",
    )

    by_document = candidates.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "size")).alias("chunks")
    )
    contents = select_keyed_texts(
        attach(texts, by_document, "chunks", "inner"), "chunks"
    )
    contents = contents.withColumn("text", F.col("text").cast("binary"))
    extract_expr = "transform(chunks, chunk -> struct(chunk, substring(text, chunk.start + 1, chunk.size) content))"
    occurrences = contents.select(*KEY, F.inline(F.expr(extract_expr))).select(
        *KEY, "chunk.*", "content"
    )
    chunk_key = F.struct(*KEY, "start", "size")
    first_occurrences = occurrences.groupBy("content").agg(
        F.min(chunk_key).alias("first")
    )
    duplicates = candidates.join(
        first_occurrences, chunk_key == F.col("first"), "left_anti"
    )
    spans = duplicates.groupBy(*KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    return spans.select(*KEY, _merge_spans(F.col("spans")).alias("removed_spans"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans. Starts and ends are both sorted, so only consecutive spans are compared."""
    heads = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end <= span.start)
    )
    tails = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end <= F.get(spans, i + 1).start),
    )
    return F.zip_with(
        heads,
        tails,
        lambda head, tail: F.struct(head.start.alias("start"), tail.end.alias("end")),
    )


def _fingerprint_chunks(texts: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Return each chunk's ``start``, ``size``, ``end`` and fingerprint. Only ``end`` includes the trailing newline."""

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            records = [
                (
                    row,
                    start,
                    min(end + 1, len(content)),
                    end - start,
                    settings.fingerprint(content[start:end]),
                )
                for row, content in enumerate(
                    batch["text"].fill_null("").cast(pa.large_binary()).to_pylist()
                )
                for start, end in settings.chunks(content)
            ]
            rows, *span_columns, fingerprints = (
                np.array(records, np.int64).reshape(-1, 5).T
            )
            columns = [
                *batch.select(KEY).take(rows).columns,
                *np.int32(span_columns),
                fingerprints,
            ]
            yield pa.record_batch(
                columns, names=[*KEY, "start", "end", "size", "fingerprint"]
            )

    return texts.mapInArrow(fingerprint_chunks, _CHUNK_SCHEMA)
