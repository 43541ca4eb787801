import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.pack_plan import enumerate_patterns, fit_repeats, plan_packing
from tallyloom.llm.packing import assemble_sequences, pack_documents
from tallyloom.llm.tables import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    random_text,
    read_documents,
)
from tests.support import collect_sorted_rows


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(reference_token_ids(text, 0), "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(
                ids[start : start + capacity]
            ), zlib.crc32(ids[start : start + capacity])


def assert_packed(pieces_df, rows, capacity):
    """Assert that each piece is packed exactly once without gaps or overflow, and return the sequence count."""
    actual = pieces_df.collect()
    assert sorted((row[:5] for row in actual), key=str) == sorted(
        reference_pieces(rows, capacity), key=str
    )
    sequence_lengths = {}
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_enumerates_all_patterns_that_fill_a_sequence():
    assert list(enumerate_patterns(5, 3, 5)) == [
        (5, 0, 0),
        (4, 1, 0),
        (3, 2, 0),
        (3, 1, 1),
        (2, 2, 1),
    ]


def test_fitted_repeats_are_the_least_squares_optimum():
    patterns = np.array(list(enumerate_patterns(30, 3, 30)))
    target_counts = np.random.default_rng(0).integers(0, 900, 31)
    repeats = fit_repeats(patterns, target_counts, np.ones(31))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=31)[1:] for pattern in patterns]
    )
    neg_gradient = packing_matrix @ (target_counts[1:] - repeats @ packing_matrix)
    assert (
        repeats.min() == 0
        and neg_gradient.max() < 0.01
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=40),
    st.sampled_from([7, 512]),
)
def test_plan_matches_length_histogram_exactly(counts, grid):
    planned_counts = np.zeros(len(counts) + 1, np.int64)
    for repeats, lengths in plan_packing(np.array([0, *counts]), grid=grid):
        assert repeats > 0 and 0 < sum(lengths) <= len(counts)
        np.add.at(planned_counts, list(lengths), repeats)
    assert planned_counts.tolist() == [0, *counts]


def test_plan_finds_optimal_packing_that_greedy_misses():
    # Greedy longest-first packing would pair the 44-token pieces and need 1,167 sequences.
    assert plan_packing(np.bincount([44, 30, 26] * 1000, minlength=101)) == [
        (1000, (44, 30, 26))
    ]


@pytest.mark.parametrize("median", [60, 330, 660])
def test_padding_stays_low_even_when_three_pieces_cannot_fill_a_sequence(median):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(median), 1, 50_000).astype(int)
        % 2048
        + 1
    )
    plan = plan_packing(np.bincount(lengths, minlength=2049))
    assert sum(layout.repeats for layout in plan) <= 1.003 * lengths.sum() / 2048


def test_packs_and_assembles_edge_cases_long_texts_and_duplicates(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 31, "a " * 32, random_text(1, 5000)]),
        (None, "no id"),
    ]
    rows += [(50, "the same row")] * 200
    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(["length", "rank", "piece"], F.lit("x"))
    )
    pieces_df = pack_documents(docs, tokenizer_file(), end_id=0, capacity=32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert assert_packed(pieces_df, rows, 32) == len(sequences)
    for row in pieces_df.collect():
        assert (
            sequences[row.sequence_id].token_ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.token_ids
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_documents(spark, []), tokenizer_file(), end_id=0).collect()
        == []
    )


def test_report_sequence_count_is_near_lower_bound(spark, small_dir):
    rows = read_documents(small_dir)
    report = queries.packed_pieces(spark, small_dir)
    min_sequences = math.ceil(
        sum(length for (length,) in collect_sorted_rows(report.select("length"))) / 2048
    )
    assert assert_packed(report, rows, 2048) <= 1.01 * min_sequences
