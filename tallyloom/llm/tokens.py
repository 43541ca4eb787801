"""Encode texts as token ids with a pretrained tokenizer.

Token id columns are binary: little-endian unsigned 32-bit integers, which ``numpy.frombuffer`` reads
without copying and which Spark serializes as a single value instead of one per token.
"""

import os
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyloom.llm.texts import Words, is_between, list_array

TOKEN = np.dtype("<u4")
ENCODING_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 64 << 20

# Sample words used to detect whether tokenization depends on context across whitespace or trailing punctuation.
_PROBE_WORDS = (
    "The",
    "of",
    "New",
    "York's",
    "12",
    "3.5%",
    "(é)",
    "-",
    "中文",
    "Mr.",
    "e.g.",
    "U.S.",
    "again,",
)
# The library's ``Encoding`` objects are large, so limit the number of texts per call.
_TEXTS_PER_CALL = 256


@dataclass(frozen=True)
class SharedTokenizer:
    """A ``tokenizers`` definition that is read once and broadcast, so executors need no local copy of the file."""

    shared: Broadcast
    vocabulary_size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        definition = Path(path).read_text(encoding="utf-8")
        vocabulary_size = Tokenizer.from_str(definition).get_vocab_size()
        return cls(
            spark.sparkContext.broadcast({"definition": definition}), vocabulary_size
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and flat token ids for whole texts, appending ``end_id`` but no other special token to each."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        offsets, ids = state["encoder"].encode(texts.fill_null(""))
        # Buffers freed as the cache grows are too small to reuse, and Arrow's allocator would otherwise retain them.
        pa.default_memory_pool().release_unused()
        return offsets + np.arange(len(offsets)), np.insert(
            ids, offsets[1:], end_id
        ).astype(TOKEN, copy=False)


class _Encoder:
    """Encodes with a per-word cache if that matches the tokenizer's output, falling back to whole texts otherwise."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget_words()
        probes = [
            separator.join(("", *_PROBE_WORDS, ""))
            for separator in (*" \t\n\v\f\r", " \n ")
        ]
        self.is_wordwise = self._encode_by_words(pa.array(probes)).equals(
            self._tokenize(probes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = (
            self._encode_by_words(texts)
            if self.is_wordwise
            else self._tokenize(texts.to_pylist())
        )
        return ids.offsets.to_numpy(), ids.values.to_numpy()

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words = _split_trailing_punctuation(Words.of(texts))
        distinct_words, word_indices = words.encoded()
        ids = self._look_up(distinct_words).take(word_indices)
        return list_array(ids.offsets.to_numpy()[words.offsets], ids.values)

    def _look_up(self, distinct_words: pa.StringArray) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > MAX_CACHE_BYTES:
            self._forget_words()
        match_indices = (
            pc.index_in(self.words, distinct_words)
            .fill_null(len(distinct_words))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[match_indices] = np.arange(len(match_indices))
        is_miss = cache_indices[:-1] < 0
        is_alpha = pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero(is_miss & is_alpha)
        non_alpha_misses = np.flatnonzero(is_miss & ~is_alpha)
        misses = np.append(alpha_misses, non_alpha_misses)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        alpha_ids = map(
            self._tokenize_as_one_text,
            _batch_texts(_to_string_list(distinct_words.take(alpha_misses))),
        )
        ids = pa.concat_arrays(
            [
                self.ids,
                *alpha_ids,
                self._tokenize(_to_string_list(distinct_words.take(non_alpha_misses))),
            ]
        )
        self.words, self.ids = (
            pa.concat_arrays([self.words, distinct_words.take(misses)]),
            ids,
        )
        return ids.take(cache_indices[:-1])

    def _forget_words(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), self._tokenize([])

    def _tokenize_as_one_text(self, words: list[str]) -> pa.ListArray:
        """Tokenize alphabetic words as one text: twice as fast, and safe if each has exactly one end-of-word token."""
        ids = self._tokenize([" ".join(words)]).values
        ends = np.flatnonzero(self.ends_word[ids.to_numpy()]) + 1
        return (
            list_array(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._tokenize(words)
        )

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        batches = (
            self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in _batch_texts(texts)
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(batches)],
            pa.list_(pa.uint32()),
        )


def _to_string_list(words: pa.StringArray) -> list[str]:
    # Ten times faster than ``to_pylist``, which first creates an Arrow scalar for every word.
    return words.to_numpy(zero_copy_only=False).tolist()


def _batch_texts(texts: list[str]) -> list[list[str]]:
    return [
        texts[start : start + _TEXTS_PER_CALL]
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    ]


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing period or comma into a separate word when it follows a lowercase ASCII letter."""
    last_pos = words.ends - 1
    is_punctuation = (words.data[last_pos] == ord(".")) | (
        words.data[last_pos] == ord(",")
    )
    splits = np.flatnonzero(
        is_punctuation & is_between(words.data[last_pos - 1], "a", "z")
    )
    starts = np.insert(words.starts, splits + 1, last_pos[splits])
    ends = np.insert(words.ends, splits, last_pos[splits])
    return replace(
        words,
        starts=starts,
        ends=ends,
        offsets=np.searchsorted(starts, words.byte_offsets),
    )
