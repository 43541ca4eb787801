import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries, sql
from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.decontamination import find_contamination, remove_contaminated_spans
from tallyloom.llm.fm_index import FmIndex
from tallyloom.plans import lookup
from tallyloom.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


def items(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


@pytest.mark.parametrize(
    ("alphabet", "length", "sample_rate"),
    [(1, 63, 4), (2, 200, 1), (5, 500, 16), (300, 900, 7)],
)
def test_fm_index_matches_brute_force_search(alphabet, length, sample_rate):
    rng = random.Random(alphabet)
    text = [alphabet, *rng.choices(range(1, alphabet + 1), k=length - 1)]
    phrases = [
        text[start : start + rng.randint(1, 6)]
        for start in rng.sample(range(length), 40)
    ]
    phrases += [rng.choices(range(alphabet + 1), k=3) for _ in range(40)] + [
        text,
        [text[-1], 0],
    ]
    index = FmIndex(np.array(text), sample_rate)
    offsets = lengths_to_offsets([len(phrase) for phrase in phrases])
    for phrase, low, high in zip(
        phrases, *index.search(np.concatenate(phrases), offsets[:-1], offsets[1:])
    ):
        expected = [
            start
            for start in range(length)
            if text[start : start + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


def test_edge_case_documents_and_benchmark_items_match_sql(spark, tmp_path):
    words = random_text("item", 30).split()
    benchmark = [
        (10, " ".join(words)),
        (9, " ".join(words[10:25])),
        (9, "École, 内科!"),
    ]
    benchmark += [(2, "ONE"), (3, None), (4, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:12]),
        " ".join(words[12:24]),
        "one " * 5000,
        "école 内科",
        "École_内科",
    ]
    texts += ["-".join(words[5:]).replace("a", "A")]
    texts += [f"{random_text(1, n)} {' '.join(words[:13])}" for n in (247, 248, 60_000)]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    items(spark, benchmark * 2).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert_matches_sql(
        queries.benchmark_overlap(spark, str(tmp_path)),
        sql.BENCHMARK_OVERLAP,
        str(tmp_path),
    )


def test_overlapping_spans_are_merged_and_removed_without_shuffle(spark):
    docs = make_documents(
        spark, [(None, "é, A b; c d. Keep a b c!"), (1, None), (1, None)]
    )
    docs = docs.withColumn("contamination", F.lit(1))
    annotated_df = find_contamination(
        docs, items(spark, [(None, "a b c"), (1, "b c d")]), window=3
    )
    assert "Exchange" not in get_physical_plan(annotated_df)
    cleaned_df = remove_contaminated_spans(annotated_df).select(
        "doc_id", "text", "contamination.item_ids", "contamination.spans"
    )
    assert collect_sorted_rows(cleaned_df) == [
        (None, "é, . Keep !", ["1"], [(4, 12), (19, 24)]),
        *[(1, None, [], [])] * 2,
    ]


def test_handles_empty_documents_or_benchmark(spark):
    docs = make_documents(spark, [(1, "a b")])
    benchmark = items(spark, [(1, "a")])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert find_contamination(docs, benchmark.limit(0)).first().contamination == (
        2,
        0,
        [],
        [],
        False,
    )


def test_results_are_unchanged_with_small_shards_and_benchmark_above_broadcast_limit(
    spark, tiny_dir, monkeypatch
):
    docs, benchmark = (
        spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = collect_sorted_rows(find_contamination(docs, benchmark))
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 5)
    assert (
        collect_sorted_rows(
            find_contamination(docs, benchmark.repartition(3), shard_bytes=20_000)
        )
        == expected
    )
    assert any(row[-1].contaminated for row in expected)


def test_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir), sql.BENCHMARK_OVERLAP, data_dir
    )
