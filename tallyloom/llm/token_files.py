"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map and index.

Documents are concatenated in id order and split into sequences. Each task writes one file and pads
only that file's last sequence. Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or of 32-bit ids for a larger vocabulary.
- ``attention_mask``: a fixed-size list of booleans, false on padding.
- ``documents``: the ``doc_id``, ``offset`` and ``length`` of each document that starts in the sequence.

Each task attempt writes to a unique file name, and only files listed in the ``manifest`` Parquet table
belong to the dataset. Orphan files from failed or retried tasks are therefore never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.documents import KEY, select_keyed_texts, open_location
from tallyloom.llm.texts import slice_batches, binary_array, list_array, struct_array
from tallyloom.llm.tokens import ENCODING_SLICE_BYTES, TOKEN, SharedTokenizer
from tallyloom.sources import storage
from tallyloom.sources.versions import VersionStore

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "part long, file string, n_sequences long, n_tokens long"
_DOCUMENT = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "length": pa.int64()}
)


def write_token_files(
    docs: DataFrame,
    root: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 512,
    pad_id: int = 0,
) -> str:
    """Tokenize all texts, appending ``end_id`` to each, into a new version under ``root`` and return its path.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed.
    Rows are not deduplicated, and null ids sort first. Other columns are ignored, and an empty
    table produces a dataset with no token files.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    dtype = (
        np.uint16
        if max(tokenizer.vocabulary_size - 1, end_id, pad_id) < 1 << 16
        else np.uint32
    )
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(dtype), sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(_DOCUMENT),
        }
    )
    sorted_df = (
        select_keyed_texts(docs).repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    )

    def pack_sequences(ids: np.ndarray, documents: pa.StructArray) -> pa.RecordBatch:
        padded_ids = np.pad(
            ids.astype(dtype), (0, -len(ids) % sequence_length), constant_values=pad_id
        )
        mask = np.pad(np.ones(len(ids), bool), (0, len(padded_ids) - len(ids)))
        row_indices, offsets = np.divmod(
            documents.field("offset").to_numpy(), sequence_length
        )
        doc_metadata = struct_array(
            _DOCUMENT, documents.field("doc_id"), offsets, documents.field("length")
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(values, sequence_length)
            for values in (padded_ids, mask)
        ]
        docs_by_row = list_array(
            np.searchsorted(row_indices, np.arange(len(columns[0]) + 1)), doc_metadata
        )
        return pa.record_batch([*columns, docs_by_row], schema=schema)

    def write_version(folder: str) -> None:
        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = slice_batches(batches, "text", ENCODING_SLICE_BYTES)
            encoded_batches = (
                (batch["doc_id"], *tokenizer.encode(batch["text"], end_id))
                for batch in slices
            )
            blocks = _iter_token_blocks(
                encoded_batches, sequence_length * sequences_per_batch
            )
            if (first_block := next(blocks, None)) is None:
                return
            partition_id = TaskContext.get().partitionId()
            n_tokens = 0
            name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
            filesystem, path = open_location(folder)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{name}"
            ) as sink, pa.ipc.new_file(sink, schema) as writer:
                for ids, documents in chain([first_block], blocks):
                    writer.write_batch(pack_sequences(ids, documents))
                    n_tokens += len(ids)
            entry = {
                "part": partition_id,
                "file": name,
                "n_sequences": -(-n_tokens // sequence_length),
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            storage.join(folder, MANIFEST)
        )

    version_store = VersionStore(spark, storage.qualify_path(spark, root))
    return version_store.path(version_store.publish_folder(write_version))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's documents as ``doc_id``, ``start`` (global token offset, without padding) and ``token_ids``."""
    folder = storage.qualify_path(spark, folder)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.join(folder, MANIFEST)
    )
    # The manifest has only one row per non-empty partition, so an unpartitioned window is cheap.
    token_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    files_df = manifest_df.select("part", "file", token_offset.alias("first_token"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_documents(
                _open_file(folder, entry["file"]), entry["first_token"]
            )

    partitioned_files_df = files_df.repartitionByRange(
        max(manifest_df.count(), 1), "part"
    )
    return partitioned_files_df.mapInArrow(
        read_partition, "doc_id long, start long, token_ids binary"
    )


class SequenceReader:
    """Random access to a dataset's sequences from a training process, without Spark.

    Files on a mounted file system are memory-mapped, and the returned arrays are zero-copy views of them.
    """

    def __init__(self, folder: str) -> None:
        filesystem, path = open_location(folder)
        manifest = pq.read_table(f"{path}/{MANIFEST}", filesystem=filesystem).sort_by(
            "part"
        )
        self._folder = folder
        self._names = manifest["file"].to_pylist()
        self._first_sequences = lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._open_files: dict[int, tuple[pa.RecordBatchFileReader, int]] = {}

    def __len__(self) -> int:
        return int(self._first_sequences[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return the input ids and attention mask of the sequence at ``index``."""
        if not 0 <= index < len(self):
            raise IndexError(f"There is no sequence {index} among {len(self)}")
        file_index = (
            int(np.searchsorted(self._first_sequences, index, side="right")) - 1
        )
        if file_index not in self._open_files:
            reader = _open_file(self._folder, self._names[file_index])
            self._open_files[file_index] = reader, reader.get_batch(0).num_rows
        reader, sequences_per_batch = self._open_files[file_index]
        batch_index, row_index = divmod(
            index - int(self._first_sequences[file_index]), sequences_per_batch
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )


def _open_file(folder: str, name: str) -> pa.RecordBatchFileReader:
    filesystem, path = open_location(storage.join(folder, name))
    source = (
        pa.memory_map(path)
        if isinstance(filesystem, LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    return pa.ipc.open_file(source)


def _iter_token_blocks(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], block_size: int
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Rechunk encoded texts into blocks of up to ``block_size`` ids, each with the documents that start in it."""
    ids = np.empty(0, TOKEN)
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    lengths = np.empty(0, np.int64)
    for batch_doc_ids, offsets, batch_token_ids in encoded_batches:
        starts = np.append(starts, len(ids) + offsets[:-1])
        lengths = np.append(lengths, np.diff(offsets))
        ids = np.append(ids, batch_token_ids)
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        while len(ids) >= block_size:
            n_docs = np.searchsorted(starts, block_size)
            yield ids[:block_size], struct_array(
                _DOCUMENT, doc_ids[:n_docs], starts[:n_docs], lengths[:n_docs]
            )
            ids = ids[block_size:]
            doc_ids = doc_ids[n_docs:]
            starts = starts[n_docs:] - block_size
            lengths = lengths[n_docs:]
    if len(ids):
        yield ids, struct_array(_DOCUMENT, doc_ids, starts, lengths)


def _iter_documents(
    reader: pa.RecordBatchFileReader, start: int
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents in batches, buffering each document until its last token has been read."""
    ids = np.empty(0, TOKEN)
    pending = pa.array([], _DOCUMENT)
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        ids = np.append(
            ids,
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy(),
        )
        pending = pa.concat_arrays([pending, batch["documents"].flatten()])
        offsets = lengths_to_offsets(pending.field("length").to_numpy())
        offsets = offsets[offsets <= len(ids)]
        complete = pending[: len(offsets) - 1]
        pending = pending[len(offsets) - 1 :]
        yield pa.record_batch(
            {
                "doc_id": complete.field("doc_id"),
                "start": start + offsets[:-1],
                "token_ids": binary_array(offsets, ids),
            }
        )
        ids = ids[offsets[-1] :]
        start = start + offsets[-1]
