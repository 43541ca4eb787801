import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.language import LanguageSettings, fit_language_model
from tallyloom.sources.tables import create_small_dataframe
from tests.llm.corpus import make_documents, random_text
from tests.support import read_table, collect_sorted_rows

# Synthetic languages. The first two differ only in letter frequencies.
ALPHABETS = {"aa": "aaabbcdefgh", "ab": "abcdefgghhh", "zh": "的一是不了人我在"}
SETTINGS = LanguageSettings(epochs=2, shard_examples=150)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_text(f"{lang}{n}", 30, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(150)
    ]
    edge_case_rows = [(None, "no label"), ("xx", None), ("xx", "12 34"), *[rows[0]] * 5]
    return create_small_dataframe(
        spark, rows + edge_case_rows, "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, SETTINGS)


def predictions(spark, model, texts):
    docs = make_documents(spark, enumerate(texts)).withColumns(
        {"language": F.lit("clash"), "lang": F.lit("zh")}
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            model.identify(docs).select("doc_id", "language.*")
        )
    ]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = f"{random_text(1, 2000, ALPHABETS['zh'])} {random_text(1, 100_000, ALPHABETS['ab'])}"
    actual = predictions(
        spark,
        model,
        [
            None,
            "",
            "12 ½ 🙂",
            random_text(1, 60, ALPHABETS["aa"]).upper(),
            "是",
            mixed_text,
        ],
    )
    assert model.languages == ("aa", "ab", "zh")
    assert actual[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in actual[3:5]] == ["aa", "zh"] and actual[5][0] != "zh"


def test_scores_are_calibrated_on_unseen_short_texts(spark, model):
    labels = ["aa", "ab"] * 400
    actual = predictions(
        spark,
        model,
        [
            random_text(n, 1 + n // 2 % 4, ALPHABETS[lang])
            for n, lang in enumerate(labels)
        ],
    )
    accuracy = np.mean([lang == label for (lang, _), label in zip(actual, labels)])
    assert accuracy > 0.8 and np.mean([score for _, score in actual]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_model_is_independent_of_input_partitioning(labelled, model):
    np.testing.assert_array_equal(
        fit_language_model(labelled.repartition(5), SETTINGS).weights, model.weights
    )


def test_l1_penalty_makes_weights_sparse_and_sampling_preserves_idf(labelled, model):
    sparse_model = fit_language_model(
        labelled, LanguageSettings(epochs=1, l1=0.1, examples_per_language=60)
    )
    assert 0 < len(sparse_model.active) < len(model.active) / 5
    np.testing.assert_array_equal(sparse_model.idf, model.idf)


def test_handles_empty_input_and_single_language_training_data(spark, labelled, model):
    assert predictions(spark, fit_language_model(labelled.limit(0)), ["abc"]) == [
        ("und", 0.0)
    ]
    assert predictions(
        spark, fit_language_model(labelled.limit(1), SETTINGS), ["abc"]
    ) == [("aa", 1.0)]
    assert predictions(spark, model, []) == []


def test_report_is_accurate_on_held_out_documents(spark, small_dir):
    report = (
        queries.predicted_languages(spark, small_dir)
        .toPandas()
        .merge(read_table(small_dir, "documents"))
    )
    assert (
        len(report) == 1000
        and report.score.between(0, 1).all()
        and 200 < report.held_out.sum() < 300
    )
    assert report[report.held_out].eval("lang == lang_pred").mean() > 0.97
