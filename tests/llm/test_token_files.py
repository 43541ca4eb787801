import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.tables import tokenizer_file
from tallyloom.llm.token_files import (
    SequenceReader,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    random_text,
    read_documents,
)
from tests.support import collect_sorted_rows, settings

TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(1, 20_000),
    "a " * 15,
    *(random_text(n, n) for n in range(40)),
]
ROWS = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(TEXTS)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs_df = make_documents(spark, ROWS[::-1]).withColumns(
        dict.fromkeys(["start", "text_hash"], F.lit("x"))
    )
    root = str(tmp_path_factory.mktemp("tokens") / "with space")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return write_token_files(
            docs_df,
            root,
            tokenizer_file(),
            end_id=1,
            sequence_length=16,
            sequences_per_batch=5,
        )


def test_documents_round_trip_in_id_order(spark, folder):
    # Simulate a partial file left by a failed task.
    Path(folder.removeprefix("file:"), "tokens-000000-lost.arrow").write_bytes(
        b"half written"
    )
    start = 0
    for row, (doc_id, text) in zip(
        read_token_files(spark, folder).orderBy("start").collect(), ROWS, strict=True
    ):
        token_ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert (row.doc_id, row.start, token_ids) == (
            doc_id,
            start,
            reference_token_ids(text, 1),
        )
        start += len(token_ids)


def test_sequences_are_fixed_length_and_zero_copy(folder):
    reader = SequenceReader(folder)
    allocated_before = pa.total_allocated_bytes()
    sequences = [reader[index] for index in reversed(range(len(reader)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.type) for ids, mask in sequences} == {
        (16, 16, pa.uint16())
    }
    unpadded_tokens = [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ]
    assert unpadded_tokens == [
        token for _, text in ROWS for token in reference_token_ids(text, 1)
    ]
    assert 1 < sum(mask.false_count > 0 for _, mask in sequences) <= 8
    with pytest.raises(IndexError):
        reader[len(reader)]


def test_write_versions_reruns_and_handles_large_token_ids_and_empty_input(
    spark, tmp_path
):
    large_id_dir = write_token_files(
        make_documents(spark, [(1, None)]),
        str(tmp_path),
        tokenizer_file(),
        end_id=70_000,
    )
    empty_dir = write_token_files(
        make_documents(spark, []), str(tmp_path), tokenizer_file(), end_id=1
    )
    assert collect_sorted_rows(read_token_files(spark, large_id_dir)) == [
        (1, 0, (70_000).to_bytes(4, "little"))
    ]
    assert (
        read_token_files(spark, empty_dir).collect() == []
        and len(SequenceReader(empty_dir)) == 0
    )


def test_report_matches_reference_encoding(spark, tiny_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_documents(tiny_dir)):
        token_ids = np.array(reference_token_ids(text, 1), "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, tiny_dir)) == expected
