import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from tallyloom.llm import induced_sort, queries, spill
from tallyloom.llm.induced_sort import sorted_suffixes
from tallyloom.llm.spill import DiskQueue, Workspace
from tallyloom.llm.substrings import SubstringSettings, remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_documents,
)
from tests.support import collect_sorted_rows


def fibonacci_word(length):
    previous, word = b"a", b"ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word


FORCE_SPLIT_SETTINGS = SubstringSettings(
    12, piece_windows=100, home_windows=800, shard_bytes=30_000, memory_rows=5000
)

STRINGS = {
    "one byte": b"x",
    "one run": b"a" * 300,
    "runs": b"".join(bytes([n * 7 % 3]) * (n % 11 + 1) for n in range(80)),
    "rising and falling": bytes([*range(256), *range(255, -1, -1)]),
    "deep recursion": fibonacci_word(600),
    "copies": random_text(1, 25).encode() * 5,
    "random": random.Random(1).randbytes(400),
}


def brute_force(rows, length):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
                kept_bytes,
            )
        )
    return results


def assert_sorts(text, workspace, max_lcp):
    blocks = zip(*sorted_suffixes(np.frombuffer(text, np.uint8), workspace, max_lcp))
    positions, lcp = (np.concatenate(parts).tolist() for parts in blocks)
    assert positions == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert lcp[1:] == [
        min(max_lcp, len(commonprefix([text[a:], text[b:]])))
        for a, b in zip(positions, positions[1:])
    ]


@pytest.mark.parametrize(("capacity", "cap"), [(24, 5), (24, 400), (10_000, 100)])
@pytest.mark.parametrize("name", STRINGS)
def test_induced_sort_order_and_lcp_match_naive_sort(tmp_path, name, capacity, cap):
    with Workspace(str(tmp_path), capacity) as workspace:
        assert_sorts(STRINGS[name], workspace, cap)
        assert any(tmp_path.iterdir()) == (len(STRINGS[name]) > capacity)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("capacity", [4, 30, 10_000])
def test_distinguishes_frequent_substrings_with_long_common_prefixes(
    tmp_path, capacity
):
    substrings = [
        b"abcdefgfedcb",
        b"abcdefgfedc",
        b"abcdefggfedcb",
        b"aabcdefgfedcb",
        b"ab",
    ]
    with Workspace(str(tmp_path), capacity) as workspace:
        assert_sorts(
            b"".join(random.Random(2).choices(substrings, k=80)), workspace, 40
        )


def test_each_suffix_is_induced_only_once(tmp_path, monkeypatch):
    text = random_text(1, 500).encode() * 2
    induced_positions = []
    original_induce = induced_sort._RecursionLevel._induce

    def spy_induce(level, seeds, direction, max_lcp):
        for block in original_induce(level, seeds, direction, max_lcp):
            induced_positions.extend(block[:, 1].tolist() if direction < 0 else [])
            yield block

    monkeypatch.setattr(induced_sort._RecursionLevel, "_induce", spy_induce)
    with Workspace(str(tmp_path), len(text)) as workspace:
        assert_sorts(text, workspace, 100)
    assert sorted(induced_positions) == list(range(len(text)))


def test_sorts_on_filesystem_without_mmap_support(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(spill, "open_location", lambda _: (remote_fs, "a"))
    with Workspace("remote://a", 50) as workspace:
        assert_sorts(STRINGS["copies"], workspace, 30)


def test_spilled_queue_drains_by_key_then_insertion_order(tmp_path):
    rows = np.column_stack(
        [np.random.default_rng(0).integers(0, 30, 1000), np.arange(1000)]
    )
    with Workspace(str(tmp_path), 50) as workspace:
        queue = DiskQueue(workspace, np.array([0, 1, 2, 10, 30]))
        for batch in np.split(rows, 50):
            queue.push(batch)
        assert len(workspace.files) > 10
        assert np.concatenate([block for block, _ in queue.drain()]).tolist() == sorted(
            rows.tolist()
        )


@pytest.mark.parametrize(
    "settings",
    [SubstringSettings(), FORCE_SPLIT_SETTINGS],
    ids=["default", "everything split"],
)
def test_matches_brute_force_on_skewed_overlapping_and_edge_case_texts(spark, settings):
    rng = random.Random(3)
    passage = random_text("passage", 40, "abcdefgh")
    texts = (
        [
            f"{random_text(n, n % 7)}{passage[n % 5 :]}{random_text(-n, 3)}"
            for n in range(120)
        ]
        + [passage] * 30
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 3000,
        "é" * 70 + "è",
        "".join(rng.choices("ab", k=3000)),
    ]
    boundary_text = random_text("edge", 60, "xyz")
    texts += [boundary_text[:60], boundary_text[60:120], boundary_text[:120]]
    texts += [
        f"1{boundary_text[200:299]}2",
        f"3{boundary_text[200:299]}4",
        boundary_text[200:300],
        boundary_text[199:],
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    deduplicated_df = remove_repeated_substrings(
        make_documents(spark, rows), settings
    ).select("doc_id", "removed_spans", "kept_bytes")
    assert collect_sorted_rows(deduplicated_df) == brute_force(rows, settings.length)


def test_handles_long_texts_duplicate_rows_null_ids_and_column_collisions(spark):
    long_text = random_text(1, 40_000)
    short_text = random_text(2, 50)
    docs_df = make_documents(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (2, f"<{long_text}>"),
            (None, short_text),
            (1, short_text),
        ],
    )
    deduplicated_df = remove_repeated_substrings(
        docs_df.withColumns(
            dict.fromkeys(["kept_bytes", "start", "content"], F.lit("x"))
        )
    )
    expected = [(None, short_text), (1, ""), (1, long_text), (1, long_text), (2, "<>")]
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "kept_bytes", "start")
    ) == [(doc_id, text.encode(), "x") for doc_id, text in expected]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    rows = read_documents(data_dir)
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    assert collect_sorted_rows(queries.repeated_substrings(spark, data_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force(rows, 100)
    ]
