"""Packing of tokenised documents into as few fixed-capacity sequences as possible.

Spark counts the pieces by length, a plan is built from that histogram (see ``pack_plan``), and each
piece is assigned to a slot in the plan by its global rank. One plan covers the whole corpus,
so packing efficiency does not depend on the number of partitions.
"""

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from tallyloom.llm.documents import store
from tallyloom.llm.pack_plan import Layout, plan_packing
from tallyloom.llm.texts import slice_batches, binary_array, struct_array
from tallyloom.llm.tokens import ENCODING_SLICE_BYTES, SharedTokenizer
from tallyloom.plans.partitioning import number_rows

CAPACITY = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT = pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Return each piece's ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids plus ``end_id``, so a null or empty text is one token. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. Every row is packed, including
    duplicates and null ids. Other columns are ignored, and empty input produces no pieces.
    ``with_ids`` adds ``token_ids`` for :func:`assemble_sequences`; without it no tokens are shuffled.
    """
    pieces = _split_into_pieces(docs, tokenizer_path, end_id, capacity).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    # The row number breaks ties, so large groups of identical pieces can be ranked across tasks without skew.
    pieces = pieces.withColumn("row_no", F.monotonically_increasing_id())
    pieces = store(pieces if with_ids else pieces.drop("token_ids"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    ranked = number_rows(
        pieces.drop("token_ids"),
        ["length", "ids_crc32", "doc_id", "piece", "row_no"],
        "rank",
    )
    assigned = ranked.withColumn(
        "place", _make_placement_udf(plan_packing(histogram))("rank")
    )
    assigned = assigned.select(
        "row_no", "doc_id", "piece", "start", "length", "ids_crc32", "place.*"
    )
    return (
        assigned.join(pieces.select("row_no", "token_ids"), "row_no")
        if with_ids
        else assigned
    ).drop("row_no")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)

    def split_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES):
            offsets, ids = tokenizer.encode(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = segment_ids(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "token_ids": binary_array(bounds, ids),
                }
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        split_docs, _PIECE_SCHEMA
    )


def _make_placement_udf(layouts: list[Layout]) -> Callable[[str], Column]:
    """Build a UDF that maps ranks to sequence ids and offsets. Slots are sorted by length to match the ranking."""
    slots, sequence_id = [], 0
    for repeats, lengths in layouts:
        offset = 0
        for length, count in Counter(lengths).items():
            slots.append((length, sequence_id, offset, count, repeats * count))
            offset += length * count
        sequence_id += repeats
    lengths, first_sequences, first_offsets, per_sequence, counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    first_ranks = lengths_to_offsets(counts)

    def assign_slots(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        row, column = np.divmod(
            ranks.to_numpy() - first_ranks[slot], per_sequence[slot]
        )
        return struct_array(
            _PLACEMENT,
            first_sequences[slot] + row,
            first_offsets[slot] + column * lengths[slot],
        )

    return F.arrow_udf(assign_slots, from_arrow_type(_PLACEMENT))
