"""Tests for quality filtering. The low-quality text is synthetic test data."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries, sql
from tallyloom.llm.quality import RiskLimits, binomial_cdf, calibrate, measure
from tallyloom.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import assert_matches_sql, read_table, collect_sorted_rows


def make_labeled_tables(spark, rows):
    """Create document and label DataFrames from (lang, text, label) triples."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = create_small_dataframe(
        spark, rows_with_ids, "doc_id long, lang string, text string, quality int"
    )
    return df.drop("quality"), df.select("doc_id", "quality")


def low_quality_text(seed):
    return " ".join(f"{word[0]}#$" for word in random_text(seed, 30).split())


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 59), (3, 200), (7, 7), (80, 2000)]
)
def test_binomial_tail_is_exact(successes, trials):
    p = Fraction(1, 20)
    expected = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(
        float(expected), rel=1e-9
    )


def test_cutoff_applies_only_to_strata_with_certified_risk(spark):
    rows = [("prose", random_text(n, 30), 1) for n in range(300)] + [
        ("prose", low_quality_text(n), 0) for n in range(300)
    ]
    # In this stratum, 20% of the documents labeled as good resemble low-quality text.
    rows += [
        ("code", low_quality_text(n) if n % 5 == 0 else random_text(n, 30), 1)
        for n in range(1000, 1300)
    ]
    rows += [
        (rare_lang, random_text(f"{rare_lang}{n}", 30), 1)
        for rare_lang in ("rare", "rarer", None)
        for n in range(60)
    ]
    rows += [
        (lang, low_quality_text(-1), None)
        for lang in ("prose", "code", "rare", None, "unlabelled")
    ]
    docs, labels = make_labeled_tables(spark, rows)
    rules = calibrate(measure(docs), labels)
    certificates = {row.stratum: row for row in rules.certificates.table.collect()}
    assert {stratum for stratum, row in certificates.items() if row.is_pooled} == {
        "rare",
        "rarer",
        None,
    }
    for row in certificates.values():
        assert row.p_values == [
            pytest.approx(binomial_cdf(row.n_rejected[0], row.n_holdout, 0.05))
        ]
        assert row.n_cutoffs == (row.p_values[0] <= 0.05 / 3)
    kept_flags = [
        is_kept
        for _, is_kept in collect_sorted_rows(
            rules.judge(measure(docs)).select("doc_id", "quality.kept")
        )
    ]
    assert kept_flags == [label == 1 for *_, label in rows[:-5]] + [
        False,
        True,
        False,
        False,
        True,
    ]


def test_significance_level_is_corrected_for_number_of_strata(spark):
    def count_certified_cutoffs(strata):
        # One false rejection in 100 has a p-value of 0.037: significant for one stratum, but not after correcting for two.
        good_rows = [
            (lang, random_text(n, 30) if n else low_quality_text(0), 1)
            for lang in strata
            for n in range(100)
        ]
        docs, labels = make_labeled_tables(
            spark, good_rows + [("a", low_quality_text(n), 0) for n in range(1, 20)]
        )
        rules = calibrate(measure(docs), labels, limits=RiskLimits(design_percent=0))
        return [row.n_cutoffs for row in rules.certificates.table.collect()]

    assert (count_certified_cutoffs("a"), count_certified_cutoffs("ab")) == (
        [1],
        [0, 0],
    )


def test_counts_match_sql_on_unlabeled_edge_cases_and_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f " * 2,
        "x " * 6,
        "one\n \n\n \none\none \none\r\n<#|>",
        random_text(1, 9),
        random_text(1, 10),
    ]
    docs, labels = make_labeled_tables(
        spark,
        [
            (None, text, None)
            for text in [*texts, f"{random_text(2, 50_000)} {random_text(2, 99)}"]
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    report = queries.quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        report.drop("kept", "failed_rule"), sql.TEXT_COUNTS, str(tmp_path)
    )
    assert report.where("kept = base_failed").isEmpty()


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs, labels = make_labeled_tables(
        spark, [("en", random_text(1, 30), 1), ("en", None, 0)]
    )
    docs = docs.union(docs).withColumns(
        dict.fromkeys(["quality", "row", "stratum", "n_cutoffs", "_key"], F.lit("x"))
    )
    rules = calibrate(measure(docs), labels.union(labels))
    evaluated_df = rules.judge(measure(docs))
    assert evaluated_df.columns == docs.columns
    assert (
        collect_sorted_rows(evaluated_df.select("doc_id", "row", "quality.kept"))
        == [(0, "x", True)] * 2 + [(1, "x", False)] * 2
    )
    assert (
        calibrate(measure(docs.limit(0)), labels)
        .judge(measure(docs.limit(0)))
        .collect()
        == []
    )


def test_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, data_dir).drop("kept", "failed_rule"),
        sql.TEXT_COUNTS,
        data_dir,
    )


def test_report_rejects_bad_documents_and_keeps_good_ones(spark, small_dir):
    report = (
        queries.quality_verdicts(spark, small_dir)
        .toPandas()
        .merge(read_table(small_dir, "labels"))
    )
    retention_by_label = report[~report.base_failed].groupby("quality").kept.mean()
    assert retention_by_label[0] < 0.1 and retention_by_label[1] > 0.98
