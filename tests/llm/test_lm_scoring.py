import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.attention import Architecture, AttentionModel, iter_window_batches
from tallyloom.llm.lm_scoring import ScoringSettings, score_documents
from tallyloom.llm.output_tree import OutputTree
from tallyloom.llm.tables import tokenizer_file
from tallyloom.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    reference_token_ids,
    random_text,
    read_documents,
    split_words,
)
from tests.support import collect_sorted_rows

SMALL_ARCHITECTURE = Architecture(width=4, hidden=5, stride=3)
COUNTS = 1000 / np.arange(1, 41) ** 2
END_ID = 49_408


@pytest.fixture(scope="module")
def model():
    tree = OutputTree.from_counts(COUNTS)
    state = np.random.default_rng(0).normal(
        0, 0.4, AttentionModel(SMALL_ARCHITECTURE, tree).state.shape
    )
    return AttentionModel(SMALL_ARCHITECTURE, tree, state)


def make_batches(model, texts, batch_tokens=1000):
    return iter_window_batches(
        lengths_to_offsets([len(text) for text in texts]),
        np.concatenate(texts),
        model.stride,
        batch_tokens,
    )


def token_scores(model, texts, batch_tokens=1000):
    scores = [
        model.log_probabilities(windows)[windows.targets >= 0]
        for windows in make_batches(model, texts, batch_tokens)
    ]
    return np.concatenate(scores)


def reference_baseline(rows, is_held_out):
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    scores = {
        token: math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for token in {*counts, ""}
    }
    return [
        (doc_id, len(tokens), sum(token in counts for token in tokens), total)
        + (
            pytest.approx(
                sum(scores.get(token, scores[""]) for token in tokens), rel=1e-10
            ),
        )
        for doc_id, tokens in sorted(tokenized_docs, key=lambda pair: pair[0])
    ]


def test_untrained_model_matches_unigram_model():
    untrained_model = AttentionModel(SMALL_ARCHITECTURE, OutputTree.from_counts(COUNTS))
    np.testing.assert_allclose(
        token_scores(untrained_model, [range(40)]),
        np.log(COUNTS / COUNTS.sum()),
        atol=1e-6,
    )


def test_next_token_probabilities_sum_to_one(model):
    scores = token_scores(
        model, [[3, 1, 30, 1, 5, next_token] for next_token in range(40)]
    )
    assert np.exp(scores[5::6]).sum() == pytest.approx(1)


def test_token_attends_only_to_its_overlapping_context_window(model):
    text = list(range(1, 13))
    changed = token_scores(model, [text]) != token_scores(
        model, [[*text[:3], 39, *text[4:]]]
    )
    assert np.flatnonzero(changed).tolist() == [3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("batch_tokens", [3, 7, 1000])
def test_each_token_is_scored_once_for_any_batch_size(model, batch_tokens):
    texts = [[1], [2, 3, 4], list(range(20)), [5, 5, 5, 5]]
    unbatched_scores = np.concatenate([token_scores(model, [text]) for text in texts])
    assert len(unbatched_scores) == 28
    np.testing.assert_allclose(
        token_scores(model, texts, batch_tokens), unbatched_scores
    )


@pytest.mark.parametrize("block_tiles", [1, 4, 128])
def test_gradients_match_finite_differences(model, block_tiles, monkeypatch):
    monkeypatch.setattr("tallyloom.llm.attention._BLOCK_TILES", block_tiles)
    (windows,) = make_batches(model, [[1, 2, 39, 4, 2, 2, 20], [7], [30, 0, 1, 2]])
    for name, (rows, gradient) in model.gradients(windows).items():
        weights = model.weights[name]
        analytic_grad = np.zeros_like(weights)
        numeric_grad = np.zeros_like(weights)
        analytic_grad[rows] = gradient
        for index in np.ndindex(weights.shape):
            for step in (1e-6, -1e-6):
                weights[index] += step
                numeric_grad[index] -= model.log_probabilities(windows).sum() / (
                    2 * step
                )
                weights[index] -= step
        np.testing.assert_allclose(analytic_grad, numeric_grad, atol=1e-6, err_msg=name)


def test_stabilized_softmax_matches_unshifted_softmax_for_large_logits(
    model, monkeypatch
):
    large_logit_model = AttentionModel(
        SMALL_ARCHITECTURE, model.tree, model.state.copy()
    )
    large_logit_model.weights["query"] *= 100
    large_logit_model.weights["output"] += 50
    texts = [list(range(30)), [7, 3], [30, 0, 1, 2]]
    stabilized_scores = token_scores(large_logit_model, texts)
    monkeypatch.setattr("tallyloom.llm.output_tree._MAX_SCORE", math.inf)
    np.testing.assert_allclose(
        stabilized_scores, token_scores(large_logit_model, texts)
    )


@pytest.mark.parametrize("seed", range(1, 10))
def test_attention_learns_dependencies_beyond_previous_token(seed):
    first, second = np.random.default_rng(seed).integers(0, 8, (2, 12_000))
    texts = np.column_stack([first, second + 8, first + 16])
    attention_model = AttentionModel(
        Architecture(stride=4), OutputTree.from_counts(np.ones(24))
    )
    for windows in make_batches(attention_model, texts[:-100], batch_tokens=128):
        attention_model.learn(windows, 0.2)
    assert token_scores(attention_model, texts[-100:])[2::3].mean() > math.log(0.9)


@pytest.mark.parametrize("max_broadcast_words", [0, 10])
def test_baseline_matches_reference_for_any_broadcast_limit(spark, max_broadcast_words):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(random_text(n, 80, "aAb") for n in range(12))])
    )
    docs = make_documents(spark, rows)
    baseline = UnigramModel.fit(docs.where("doc_id % 3 != 0"), max_broadcast_words)
    assert len(baseline.frequent.value) <= max_broadcast_words
    scored_df = baseline.score(
        docs.withColumn("tally", baseline.tally("text")), "doc_id"
    )
    actual_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", F.lit(baseline.n_tokens), "base_score"
    )
    assert collect_sorted_rows(actual_df) == reference_baseline(
        rows, lambda doc_id: doc_id % 3 == 0
    )


def test_handles_edge_cases_long_texts_duplicates_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(1, 30_000)),
        (21, "twice"),
        (21, "twice"),
        (None, "no id"),
    ]
    docs = make_documents(spark, rows).withColumns(
        dict.fromkeys(["held_out", "ids", "score"], F.lit("x"))
    )
    settings = ScoringSettings(rounds=2, shard_tokens=20_000)
    scored_df = score_documents(docs, F.col("doc_id") < 3, tokenizer_file(), settings)
    actual = collect_sorted_rows(
        scored_df.select("doc_id", "held_out", "n_subwords", "score")
    )
    expected = [
        (doc_id, doc_id in (0, 1, 2), len(reference_token_ids(text, END_ID)))
        for doc_id, text in [rows[-1], *rows[:-1]]
    ]
    assert [row[:3] for row in actual] == expected
    assert all(-math.inf < score < 0 for *_, score in actual) and actual[-1][
        3
    ] == pytest.approx(actual[-2][3])


def test_empty_training_set_gives_uniform_subword_distribution(spark):
    docs = make_documents(spark, [(1, "one two")])
    settings = ScoringSettings(rounds=1)
    scored_df = score_documents(docs, F.lit(True), tokenizer_file(), settings)
    assert collect_sorted_rows(scored_df) == [
        (1, True, 3, 0, 0, 0.0, pytest.approx(-3 * math.log10(END_ID + 1)), 3)
    ]
    assert (
        score_documents(
            docs.limit(0), F.lit(False), tokenizer_file(), settings
        ).collect()
        == []
    )


def test_report_matches_reference_baseline_and_outperforms_subword_unigrams_on_held_out_texts(
    spark, tiny_dir
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 == 0

    rows = read_documents(tiny_dir)
    report = collect_sorted_rows(queries.language_model_scores(spark, tiny_dir))
    assert [(row[0], *row[2:6]) for row in report] == reference_baseline(
        rows, is_held_out
    )
    assert all(row[1] == is_held_out(row[0]) for row in report)

    tokens_by_doc = {doc_id: reference_token_ids(text, END_ID) for doc_id, text in rows}
    counts = (
        np.bincount(
            [
                token
                for doc_id, tokens in tokens_by_doc.items()
                if not is_held_out(doc_id)
                for token in tokens
            ]
        )
        + 0.1
    )
    unigram_score = sum(
        np.log10(counts[tokens] / counts.sum()).sum()
        for doc_id, tokens in tokens_by_doc.items()
        if is_held_out(doc_id)
    )
    assert sum(row[6] for row in report if row[1]) > 0.9 * unigram_score
