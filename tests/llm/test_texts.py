import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import tokens
from tallyloom.llm.arrays import (
    splitmix64,
    stable_argsort,
    suffix_array,
    rolling_hashes,
)
from tallyloom.llm.tables import tokenizer_file
from tallyloom.llm.texts import Words, slice_bounds
from tallyloom.llm.tokens import SharedTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    split_words,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(
    st.lists(
        st.none() | st.text("ab\x00é \n\v\x1c", max_size=40), min_size=2, max_size=6
    )
)
def test_words_and_hashes_match_reference_split(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    expected = [split_words(text) for text in texts[1:]]
    vocabulary, codes = words.encoded()
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert vocabulary.take(codes).to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_slice_bounds_cover_all_texts_and_split_after_long_text():
    texts = pa.array(["a" * 3, None, "b" * 50, "c", "d" * 4])
    assert list(slice_bounds(texts, 10)) == [(0, 3), (3, 2)]


@deterministic_settings
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 12))
def test_rolling_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(splitmix64(np.array(values, np.uint64)), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@pytest.mark.parametrize("scale", [1, 2**20, 2**60])
def test_argsort_is_stable_for_any_key_range(scale):
    keys = np.random.default_rng(0).integers(0, 7, 500) * scale
    np.testing.assert_array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 900]), max_size=60))
def test_prefix_doubling_sorts_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def encoded(tokenizer, texts):
    offsets, token_ids = tokenizer.encode(pa.array(texts, pa.string()), 7)
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_across_cache_overflow(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 3000)
    tokenizer = SharedTokenizer.load(spark, tokenizer_file(name))
    for texts in (
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS,
        [random_text(1, 300)],
        [None],
        [random_text(1, 300), "x" * 3000],
    ):
        assert encoded(tokenizer, texts) == [
            reference_token_ids(text, 7, name) for text in texts
        ]


def test_per_word_encoding_matches_reference_tokenizer_on_arbitrary_text(spark):
    tokenizer = SharedTokenizer.load(spark, tokenizer_file())

    @deterministic_settings
    @given(
        st.lists(
            st.text(
                st.sampled_from("aS's.,1 \n\u0301\u0338Σ")
                | st.characters(codec="utf-8")
            ),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encoded(tokenizer, texts) == [
            reference_token_ids(text, 7) for text in texts
        ]

    assert_matches_reference()
