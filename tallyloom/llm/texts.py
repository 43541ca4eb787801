"""Working on Arrow arrays of texts inside tasks, a bounded slice at a time."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyloom.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    true_spans,
)

SLICE_BYTES = 1 << 20

# Half-open ranges of a text's UTF-8 bytes.
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """The start and length of slices that hold ``size`` bytes, plus the rest of the text that fills them."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    return zip(*find_runs(starts // size))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the bytes of a text or binary column."""
    for batch in batches:
        for bounds in slice_bounds(batch[column], size):
            yield batch.slice(*bounds)


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    result: pa.DataType,
    size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Make a column function of ``compute``, which is given slices of texts with nulls made empty."""

    def over_slices(texts: pa.Array) -> pa.Array:
        parts = [
            compute(texts.slice(*bounds).fill_null(""))
            for bounds in slice_bounds(texts, size)
        ]
        return pa.chunked_array(parts, result).combine_chunks()

    return F.arrow_udf(over_slices, from_arrow_type(result))


def struct_array(kind: pa.StructType, *fields: Iterable) -> pa.StructArray:
    """A struct array of the given type from one array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(values, field.type) for values, field in zip(fields, kind)], type=kind
    )


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """The segments of a flat array as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(
    offsets: np.ndarray, values: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The segments of a flat array as raw bytes, without copying them."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flat_values(
    array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`binary_array`: segment offsets and a flat view of the values."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != ord(" ")) & ~is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Bytes within a range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


@dataclass(frozen=True)
class Words:
    """The words of several texts, as spans of one buffer in which a line feed follows each text."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> Self:
        terminator = pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        byte_offsets, data = flat_values(
            pc.binary_join_element_wise(texts, *terminator, null_handling="replace")
        )
        inside = is_word_byte(data)
        starts, ends = true_spans(inside)
        return cls(
            data,
            inside,
            starts,
            ends,
            byte_offsets,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encoded(self) -> tuple[pa.StringArray, np.ndarray]:
        """The distinct words, and for every word its place among them."""
        words = binary_array(
            lengths_to_offsets(self.ends - self.starts),
            self.data[self.inside],
            pa.string(),
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, computed eight bytes at a time."""
        eight_bytes = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )

        def block_hashes(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            bytes_left = bytes_left.astype(np.uint64)
            blocks = eight_bytes[starts] << (64 - 8 * np.minimum(bytes_left, 8))
            return splitmix64(blocks + bytes_left * np.uint64(0xD6E8FEB86659FD93))

        lengths = self.ends - self.starts
        hashes = block_hashes(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        further_blocks = (lengths[long] - 1) // 8
        skipped = 8 * concat_ranges(1, further_blocks)
        word = np.repeat(long, further_blocks)
        further = block_hashes(self.starts[word] + skipped, lengths[word] - skipped)
        hashes[long] += np.add.reduceat(
            further, lengths_to_offsets(further_blocks)[:-1]
        )
        return hashes


def remove_spans(text: Column | str, spans: Column | str) -> Column:
    """The UTF-8 bytes of a text outside sorted, disjoint spans. A null text stays null."""

    def remainder(content: bytes | None, cuts: list[dict] | None) -> bytes | None:
        if not cuts:
            return content
        kept = zip(
            [0, *(cut["end"] for cut in cuts)],
            [*(cut["start"] for cut in cuts), len(content)],
        )
        return b"".join(content[start:end] for start, end in kept)

    def remainders(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), cuts)
        return pa.array(
            (remainder(content.as_py(), own.as_py()) for content, own in pairs),
            pa.binary(),
        )

    # Otherwise a filter on the result would evaluate it again, in a second Python worker per task.
    return F.arrow_udf(remainders, "binary").asNondeterministic()(text, spans)
