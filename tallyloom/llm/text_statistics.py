"""Per-text character, word and line counts used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyloom.llm.arrays import (
    spans_to_mask,
    splitmix64,
    segment_ids,
    concat_ranges,
    segment_sums,
    rolling_hashes,
)
from tallyloom.llm.texts import Words, is_between, struct_array, make_text_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_letters",
    "n_short_words",
)
_STATISTICS = pa.struct(dict.fromkeys(COUNTS, pa.int64()))


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``COUNTS`` computed over the whole text. All counts are 0 for a null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are
    ignored; a duplicate line equals an earlier one. A repeat word is part of a word 5-gram that
    occurs more than once. Letters are A-Z, a-z and all non-ASCII characters.
    """
    return make_text_udf(_compute_statistics, _STATISTICS)(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_offsets))

    lengths = words.ends - words.starts
    word_chars = segment_sums(lengths, words.offsets) - count_per_text(
        data & 0xC0 == 0x80
    )
    is_ascii_non_letter = (
        words.inside & (data < 0x80) & ~is_between(data | 0x20, "a", "z")
    )
    n_lines, n_distinct_lines = np.array(
        [_count_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    ).T
    counts = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
        "n_lines": n_lines,
        "n_capitals": count_per_text(is_between(data, "A", "Z")),
        "n_digits": count_per_text(is_between(data, "0", "9")),
        "n_letters": word_chars - count_per_text(is_ascii_non_letter),
        "n_short_words": segment_sums(lengths <= SHORT_WORD_BYTES, words.offsets),
    }
    return struct_array(_STATISTICS, *(counts[name] for name in COUNTS))


def _count_lines(content: bytes) -> tuple[int, int]:
    lines = [line for line in content.split(b"\n") if line and not line.isspace()]
    return len(lines), len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    window_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    text_salts = splitmix64(np.arange(len(window_counts), dtype=np.uint64))
    keys = (
        rolling_hashes(words.hashes(), REPEAT_WINDOW)[starts]
        + text_salts[segment_ids(window_counts)]
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return spans_to_mask(
        repeated_starts, repeated_starts + REPEAT_WINDOW, len(words.starts)
    )
