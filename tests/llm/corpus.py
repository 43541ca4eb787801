"""Synthetic documents and shared helpers for the corpus tests."""

import random
import re
import string
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tallyloom.llm.tables import tokenizer_file
from tallyloom.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "One",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 J\u030c \u0301 内科 🙂",
    "no\u00a0break\u2003wide\x85next\x1cfile \x00 nul",
    "it's  <|endoftext|>a<|startoftext|>. <|ENDOFTEXT|> 1,234.5 'll end.\u0338 x.,y a.'s\r\n",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words, alphabet="abcdefghijklmnopé"):
    """Generate random words. Texts from different seeds have no long common substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def make_documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def read_documents(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@cache
def plain_tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(text, end_id, name="word_bpe_49k.json"):
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
