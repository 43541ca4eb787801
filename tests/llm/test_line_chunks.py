import random
from itertools import combinations

from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.line_chunks import ChunkSettings, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_documents,
)
from tests.support import collect_sorted_rows


def random_lines(seed, num_lines):
    return "\n".join(random_text(f"{seed}:{i}", 6) for i in range(num_lines))


def reference_dedup(rows, settings=ChunkSettings()):
    seen, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        remaining = dict(enumerate(content))
        for start, end in settings.chunks(content):
            if content[start:end] in seen:
                for offset in range(start, end + 1):
                    remaining.pop(offset, None)
            seen.add(content[start:end])
        deduped_rows.append((doc_id, text and bytes(remaining.values()).decode()))
    return deduped_rows


def test_each_pair_of_adjacent_lines_is_a_chunk():
    content = random_lines(0, 200).encode()
    chunks = [content[start:end] for start, end in ChunkSettings().chunks(content)]
    lines = content.split(b"\n")
    assert chunks == [b"\n".join(pair) for pair in zip(lines, lines[1:])]


def test_embedded_duplicates_of_two_to_six_lines_are_fully_removed(spark):
    rows, expected = [], []
    for num_lines in range(2, 7):
        passage = "\n".join(
            random_text(f"passage {num_lines}:{i}", 30) for i in range(num_lines)
        )
        for shift in range(6):
            doc_id = len(rows)
            before = random_lines(f"before {doc_id}", shift + 1)
            after = random_lines(f"after {doc_id}", 2)
            rows.append((doc_id, f"{before}\n{passage}\n{after}"))
            expected.append(
                (doc_id, f"{before}\n{after}", 1) if shift else (*rows[-1], 0)
            )
    deduped_df = remove_repeated_chunks(make_documents(spark, rows))
    assert (
        collect_sorted_rows(
            deduped_df.select("doc_id", "text", F.size("removed_spans"))
        )
        == expected
    )


def test_short_and_blank_lines_match_brute_force(spark):
    rng = random.Random(0)
    choices = [
        "",
        " ",
        "a",
        "é",
        "ten bytes.",
        "a line of twenty-one.",
        random_text("long", 12),
    ]
    rows, expected, seen = [], [], set()
    for doc_id in range(150):
        lines = [f"head {doc_id}", *rng.choices(choices, k=12), f"foot {doc_id}"]
        removed_indices = set()
        for first, last in combinations(
            [i for i, line in enumerate(lines) if line.strip()], 2
        ):
            block = "\n".join(lines[first : last + 1]).encode()
            if len(block) >= 32 and block in seen:
                removed_indices.update(range(first, last + 1))
            seen.add(block)
        rows.append((doc_id, "\n".join(lines)))
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
            )
        )
    assert (
        collect_sorted_rows(
            remove_repeated_chunks(make_documents(spark, rows)).select("doc_id", "text")
        )
        == expected
        != rows
    )


def test_exact_duplicate_text_is_removed_including_leading_and_trailing_blank_lines(
    spark,
):
    texts = [f"\n \n{random_lines(1, 3)}\n\n\n", "a\nb" + "\n" * 40]
    deduped_df = remove_repeated_chunks(
        make_documents(spark, list(enumerate(texts * 2)))
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == list(
        enumerate([*texts, "", ""])
    )


def test_duplicate_passage_is_removed_at_any_offset(spark):
    passage = random_lines("passage", 60)
    rows = [
        (
            shift,
            f"{random_lines(shift, shift + 1)}\n{passage}\n{random_lines(-shift - 1, 3)}",
        )
        for shift in range(6)
    ]
    (_, first_text), *later_rows = collect_sorted_rows(
        remove_repeated_chunks(make_documents(spark, rows)).select("doc_id", "text")
    )
    assert first_text == rows[0][1]
    for doc_id, text in later_rows:
        removed_lines = set(rows[doc_id][1].split("\n")) - set(text.split("\n"))
        assert removed_lines <= set(passage.split("\n")) and len(removed_lines) >= 48


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark):
    class ConstantFingerprintSettings(ChunkSettings):
        def fingerprint(self, chunk):
            return 0

    rows = [(doc_id, random_lines(doc_id % 4, 9)) for doc_id in range(6)]
    deduped_df = remove_repeated_chunks(
        make_documents(spark, rows), ConstantFingerprintSettings()
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        *rows[:4],
        (4, ""),
        (5, ""),
    ]


def test_edge_cases_long_texts_and_hot_keys_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[random_text(1, 80)] * 2,
        *["a\nb"] * 2,
        *[f"\n\n{random_lines(2, 2)}\n"] * 300,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                "the same line again and again\n" * 20_000,
                f"{random_lines(3, 30)}\n" * 3,
            ]
        )
    )
    deduped_df = remove_repeated_chunks(make_documents(spark, rows))
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == reference_dedup(
        rows
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    first = random_lines(1, 4)
    second = random_lines(2, 4)
    docs = make_documents(
        spark, [(1, first), (1, first), (2, first), (None, second), (1, second)]
    )
    deduped_df = remove_repeated_chunks(
        docs.withColumns(
            dict.fromkeys(["removed_spans", "text_hash", "docs"], F.lit("x"))
        )
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "text_hash",
        "docs",
        "removed_spans",
    ]
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, second),
        (1, ""),
        (1, first),
        (1, first),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []


def test_report_matches_reference(spark, data_dir):
    rows = read_documents(data_dir)
    report = collect_sorted_rows(queries.deduplicated_lines(spark, data_dir))
    assert [row[:2] for row in report] == reference_dedup(rows)
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    assert all(
        sizes[doc_id] == len((text or "").encode()) + removed_bytes
        for doc_id, text, _, removed_bytes in report
    )
    assert any(removed_bytes for *_, removed_bytes in report)
