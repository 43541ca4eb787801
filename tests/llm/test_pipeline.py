"""End-to-end tests for the corpus pipeline. The low-quality text is synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.plans.scratch import materialize
from tallyloom.sources.tables import create_small_dataframe
from tests.llm.corpus import reference_token_ids, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "quality",
    "removed_spans",
    "contamination",
    "is_first",
    "extras",
    "length",
]

PASSAGE = "\n".join(random_text(f"line {i}", 8) for i in range(30))
QUESTION = random_text("question", 20)
CLEAN = {doc_id: random_text(doc_id, 60) for doc_id in range(100, 260)} | {
    1: PASSAGE,
    2: random_text("long", 30_000),
}
SHORTENED = {3: f"{random_text('own', 60)}\n{PASSAGE}"}
DROPPED = {
    "quality_rules": {10: None, 11: "", 12: "too short", 13: "again and " * 40}
    | {
        doc_id: random_text(doc_id, 60).replace(" ", "$$$ ")
        for doc_id in range(300, 320)
    },
    "line_dedup": {20: PASSAGE},
    "ngram_jaccard_join": {400: f"{CLEAN[100]} indeed", 401: CLEAN[101]},
    "benchmark_decontamination": {40: f"{random_text('host', 100)} {QUESTION}"},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1) for doc_id in CLEAN] + [
        (doc_id, 0) for doc_id in DROPPED["quality_rules"]
    ]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(root / "labels.parquet")
    )
    create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(str(root / "benchmark.parquet"))
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        str(root / "documents.parquet")
    )
    return str(root)


def test_each_stage_drops_exactly_the_expected_documents(spark, folder):
    texts = (
        CLEAN
        | SHORTENED
        | {
            doc_id: text
            for stage_texts in DROPPED.values()
            for doc_id, text in stage_texts.items()
        }
    )
    rows = [
        (doc_id, text, "en", None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, random_text("no id", 40), None, None, None)]
    docs = create_small_dataframe(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    )
    expected_ids = {*texts, None}
    expected_dtypes = docs.dtypes

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder), name)
        expected_ids -= set(DROPPED[name])
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert docs.count() == len(rows_by_id) and all(
        rows_by_id[doc_id].text == text for doc_id, text in CLEAN.items()
    )
    assert rows_by_id[3].n_chars == len(rows_by_id[3].text) < len(
        SHORTENED[3]
    ) / 2 and rows_by_id[3][5:] == ("x",) * len(CONFLICTING_COLUMNS)
    packed_lengths = dict(
        pack(spark, docs, folder).groupBy("doc_id").sum("length").collect()
    )
    assert packed_lengths == {
        doc_id: len(reference_token_ids(row.text, 0))
        for doc_id, row in rows_by_id.items()
    }


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
