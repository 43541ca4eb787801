"""Tests for cleaning, encoding and scaling on small synthetic DataFrames."""

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import cleaning, frequencies, indicators
from tallyloom.operators.features import FeatureColumns, FeatureEncoder
from tallyloom.operators.frequencies import FrequencyEncoding
from tallyloom.operators.indicators import ClassNames, OneHotEncoding
from tallyloom.operators.sketches import CountMinEncoding, approx_cardinalities
from tallyloom.plans import lookup
from tallyloom.sources.tables import create_small_dataframe
from tests.support import NAN, get_physical_plan, collect_sorted_rows


def test_column_at_missing_value_threshold_is_kept(spark):
    rows = [("?", "?", NAN), ("", "", None), ("NA", None, NAN), (" ", "x", 1.0)]
    df = create_small_dataframe(spark, rows, "half string, most string, numbers double")
    assert cleaning.drop_sparse_columns(df, ["?", ""], 0.5).columns == ["half"]


def test_empty_dataframe_has_no_sparse_columns(spark):
    assert collect_sorted_rows(
        cleaning.missing_profile(create_small_dataframe(spark, [], "a int"), [], 0.5)
    ) == [("a", 0, None, False)]


def test_drop_incomplete_rows_keeps_empty_strings(spark):
    df = create_small_dataframe(
        spark,
        [("", 1.0), ("a", NAN), ("?", 2.0), (None, 3.0)],
        "text string, `a.b` double",
    )
    assert collect_sorted_rows(cleaning.drop_incomplete_rows(df, ["?"])) == [("", 1.0)]


def test_drop_columns_rejects_unknown_column(spark):
    with pytest.raises(KeyError, match="typo"):
        cleaning.drop_columns(spark.range(1), ["id", "typo"])


@pytest.mark.parametrize("broadcast_rows", [1000, 1])
def test_frequency_encoding_of_seen_unseen_and_missing_values(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    schema = "text string, number int"
    train_df = create_small_dataframe(
        spark, [("a", 1), ("a", 1), ("a", None), ("b", None), (None, None)], schema
    )
    test_df = create_small_dataframe(
        spark, [("a", 1), ("b", 2), ("A", None), (None, 1)], schema
    )
    FrequencyEncoding.fit(train_df, ["text", "number"], "_freq").save(
        spark, str(tmp_path)
    )
    assert collect_sorted_rows(
        FrequencyEncoding.load(spark, str(tmp_path)).transform(test_df)
    ) == [
        (None, 1, None, 1.0),
        ("A", None, 0.0, None),
        ("a", 1, 0.75, 1.0),
        ("b", 2, 0.25, 0.0),
    ]


def test_value_frequencies_scans_input_once(spark, tiny_dir):
    searches_df = spark.read.parquet(f"{tiny_dir}/hotel_searches.parquet")
    frequencies_df = frequencies.value_frequencies(
        searches_df, ["channel", "hotel_market"]
    )
    frequencies_df.collect()
    assert (
        get_physical_plan(frequencies_df)
        .split("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    ("labels", "weights"),
    [
        ([0] * 8 + [1] * 2 + [None], {0: 0.625, 1: 2.5}),
        ([7, 7], {7: 1.0}),
        ([None], {}),
    ],
)
def test_class_weights(spark, labels, weights):
    weighted_df = frequencies.balanced_class_weights(
        create_small_dataframe(spark, zip(labels), "label int"), "label"
    )
    assert collect_sorted_rows(weighted_df) == [
        (label, weights[label]) for label in labels if label is not None
    ]


def test_one_hot_columns_include_all_categories_in_numeric_order(spark):
    df = create_small_dataframe(
        spark,
        [(11, "x", 0), (2, "x", 1), (8, "x", 2), (None, "x", 3)],
        "s int, t string, id int",
    )
    encoded_df = indicators.one_hot_encode(df, ["s", "t"])
    assert encoded_df.columns == ["id", "s_2", "s_8", "s_11", "t_x"]
    assert collect_sorted_rows(encoded_df) == [
        (0, 0, 0, 1, 1),
        (1, 1, 0, 0, 1),
        (2, 0, 1, 0, 1),
        (3, 0, 0, 0, 1),
    ]


def test_one_hot_encoding_handles_case_special_characters_and_all_null_columns(spark):
    schema = "t string, nothing int"
    train_df = create_small_dataframe(
        spark, [(t, None) for t in ("a", "A", "", "é'")], schema
    )
    encoding = OneHotEncoding.fit(train_df, ["t", "nothing"])
    test_df = create_small_dataframe(
        spark, [("A", None), ("new", 1), ("é'", None), (None, None)], schema
    )
    assert encoding.names == ["t_", "t_A", "t_a", "t_é'"]
    assert collect_sorted_rows(
        test_df.select(
            "t", encoding.indicators(), encoding.hot_names(), encoding.unseen_count()
        )
    ) == [
        (None, [0, 0, 0, 0], [], 0),
        ("A", [0, 1, 0, 0], ["t_A"], 0),
        ("new", [0, 0, 0, 0], [], 2),
        ("é'", [0, 0, 0, 1], ["t_é'"], 0),
    ]
    empty_col, upper_col, lower_col, accented_col = (
        encoded_df := encoding.transform(test_df)
    ).columns
    assert (empty_col, upper_col[:4], lower_col[:4], accented_col) == (
        "t_",
        "t_A_",
        "t_a_",
        "t_é'",
    )
    assert collect_sorted_rows(encoded_df.select(upper_col, lower_col)) == [
        (0, 0)
    ] * 3 + [(1, 0)]
    assert collect_sorted_rows(encoding.mapping(test_df))[1] == ("t", "A", 1, upper_col)


def test_one_hot_encoding_rejects_too_many_categories(spark, monkeypatch):
    monkeypatch.setattr(indicators, "MAX_INDICATORS", 5)
    with pytest.raises(ValueError, match="frequency encoding"):
        OneHotEncoding.fit(spark.range(6), ["id"])


def test_label_encoding_round_trips(spark):
    df = create_small_dataframe(spark, zip(["b", "a", "B", "b"]), "label string")
    classes = ClassNames.fit(df, "label")
    encoded_df = indicators.encode_labels(
        frequencies.distinct_classes(df, "label"), "label", classes
    )
    assert collect_sorted_rows(
        encoded_df.select("*", classes.name(F.col("class_index")))
    ) == [
        ("B", 0, [1, 0, 0], "B"),
        ("a", 1, [0, 1, 0], "a"),
        ("b", 2, [0, 0, 1], "b"),
    ]


COLUMNS = FeatureColumns(["age"], ["drug", "drug_mix", "ward"], ["code"], "_freq")
SCHEMA = "id int, age int, drug string, drug_mix string, ward int, code string"


@pytest.fixture(scope="module")
def patients(spark):
    rows = [
        (1, 30, "Up", "No", 11, "a"),
        (2, 0, "No", "No", 2, "a"),
        (3, 5, "No", "No", 2, "a"),
        (4, 9, "Up", "No", 2, "b"),
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


def test_reloaded_encoder_assembles_numeric_one_hot_and_frequency_features(
    spark, patients, tmp_path
):
    FeatureEncoder.fit(patients, COLUMNS).save(spark, str(tmp_path))
    encoder = FeatureEncoder.load(spark, str(tmp_path))
    test_df = create_small_dataframe(
        spark, [(1, 30, "Up", "No", 11, "a"), (5, 1, "Down", "No", 3, "z")], SCHEMA
    )
    assert encoder.names == [
        "age",
        "drug_No",
        "drug_Up",
        "drug_mix_No",
        "ward_2",
        "ward_11",
        "code_freq",
    ]
    assert collect_sorted_rows(encoder.to_vectors(test_df, ["id"])) == [
        (1, [30, 0, 1, 1, 0, 1, 0.75]),
        (5, [1, 0, 0, 1, 0, 0, 0]),
    ]
    for variant in (encoder, encoder.select_features([4, 6, 2, 0])):
        sparse_rows = variant.with_sparse_vector(
            variant.shares.transform(test_df)
        ).collect()
        dense_rows = collect_sorted_rows(variant.to_vectors(test_df, ["id"]))
        assert (
            sorted((row.id, list(row.features.toArray())) for row in sparse_rows)
            == dense_rows
        )
    assert collect_sorted_rows(
        encoder.select_features([6, 2]).to_vectors(test_df, ["id"])
    ) == [(1, [0.75, 1]), (5, [0, 0])]


def test_fit_selected_preserves_feature_order(patients):
    feature_names = ["ward_99", "drug_mix_No", "age", "ward_11"]
    encoded_df = FeatureEncoder.fit_selected(
        patients, COLUMNS, feature_names
    ).to_columns(patients, ["id"])
    assert encoded_df.columns == ["id", *feature_names]
    assert collect_sorted_rows(encoded_df)[:2] == [(1, 0, 1, 30, 1), (2, 0, 1, 0, 0)]
    with pytest.raises(KeyError, match="height"):
        FeatureEncoder.fit_selected(patients, COLUMNS, ["height"])


@pytest.fixture(scope="module")
def long_tail(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 = 1 THEN NULL WHEN id % 5 = 0 THEN id % 50 ELSE id END"
    return spark.range(300_000).selectExpr(
        f"int({code_expr}) AS code", "int(NULL) AS nothing"
    )


def test_approx_cardinality_is_within_tolerance_and_ignores_duplicates_and_partitioning(
    long_tail,
):
    (_, value_count, estimate), null_column_stats = collect_sorted_rows(
        approx_cardinalities(long_tail.coalesce(1), long_tail.columns)
    )
    exact_count, exact_cardinality = long_tail.agg(
        F.count("code"), F.count_distinct("code")
    ).first()
    assert (value_count, estimate) == (
        exact_count,
        pytest.approx(exact_cardinality, rel=0.03),
    )
    assert null_column_stats == ("nothing", 0, 0)
    duplicated_df = long_tail.union(long_tail).repartition(5)
    assert approx_cardinalities(duplicated_df, ["code"]).first()[1:] == (
        2 * value_count,
        estimate,
    )


def test_count_min_encoding_is_within_tolerance_and_never_underestimates(long_tail):
    exact_df = frequencies.value_frequencies(long_tail, ["code"]).withColumnRenamed(
        "value", "code"
    )
    encoding = CountMinEncoding.fit(long_tail, ["code"])
    error = F.col("code_estimate") - F.col("share")
    min_error, max_error = (
        encoding.transform(exact_df, "_estimate")
        .agg(F.min(error), F.max(error))
        .first()
    )
    assert 0 <= min_error <= max_error < 0.001
    assert (
        encoding.transform(long_tail, "_estimate")
        .where("isnull(code) != isnull(code_estimate)")
        .isEmpty()
    )
