"""Tests for CSV export parsing. All malformed lines are synthetic."""

import csv
import io
import random

import pytest

from tallyloom.functions.missing import DEFAULT_MISSING_TOKENS
from tallyloom.sources.csv_exports import (
    CsvLayout,
    infer_types,
    load_export,
    parse_lines,
    scan_csv_inferred,
    scan_csv_null_tokens,
)
from tests.pictures import write_tree
from tests.support import read_report, collect_sorted_rows, settings

LAYOUT = CsvLayout(
    {"id": "int", "note": "string", "amount": "double"},
    ["?"],
    header_aliases={"": "id"},
)


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [("a.csv", line) for line in lines], "file_name string, line_text string"
    )


def test_only_declared_null_token_parses_as_null(spark):
    notes = ["?", '"?"', "", '""', "None", "NULL", "NA", " ?", "012"]
    parsed = parse_lines(
        create_lines_df(
            spark, [f"{row_id},{note},?" for row_id, note in enumerate(notes)]
        ),
        LAYOUT,
    )
    assert [note for _, note, _ in collect_sorted_rows(parsed.accepted)] == [
        None,
        None,
        "",
        "",
        "None",
        "NULL",
        "NA",
        " ?",
        "012",
    ]


def test_every_line_is_accepted_rejected_or_empty(spark):
    accepted = {
        '1,"a, ""b""",+1.5e2': (1, 'a, "b"', 150.0),
        '"-2",5" tall,.5': (-2, '5" tall', 0.5),
        "+2147483647,内科,3.": (2147483647, "内科", 3.0),
    }
    rejected = {
        '1,"open,2': "broken quoting",
        '1,a,"2': "broken quoting",
        '1,"a"b,2': "broken quoting",
        "1,a": "wrong number of fields",
        "1,a,2,": "wrong number of fields",
        " ": "wrong number of fields",
        "2147483648,a,2": "id is no int",
        "1.0,a,2": "id is no int",
        " 1,a,2": "id is no int",
        ",a,2": "id is no int",
        "1,a,inf": "amount is no double",
        "1,a,2d": "amount is no double",
        "?1,a,2": "id is no int",
        "1,a,2\n": "amount is no double",
    }
    parsed = parse_lines(
        create_lines_df(spark, [*accepted, *accepted, "", *rejected]), LAYOUT
    )
    assert collect_sorted_rows(parsed.accepted) == sorted([*accepted.values()] * 2)
    assert collect_sorted_rows(parsed.rejected) == sorted(
        ("a.csv", *pair) for pair in rejected.items()
    )


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices('a,"\\ #\t\x1fé', k=rng.randint(0, 8))), n / 8)
        for n in range(3000)
    ]
    rows.append((-1, 'long, "quoted" ' * 20_000, 0.0))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ("note", "id", "amount"),
            *((note, row_id, amount) for row_id, note, amount in rows),
        ]
    )
    (tmp_path / "a.csv").write_text(buffer.getvalue(), newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert collect_sorted_rows(
            scan_csv_null_tokens(spark, str(tmp_path), LAYOUT).accepted
        ) == sorted(rows)


def test_load_quarantines_rejected_lines_with_source_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/may 1+.csv").write_text(",NOTE,amount\n1,a,2\n\nx,b,3\n")
    (tmp_path / "in/june.csv").write_text(",NOTE,amount\n#,c,4\n5,d,?")
    loaded_df = load_export(spark, str(tmp_path / "in"), str(tmp_path / "out"), LAYOUT)
    assert collect_sorted_rows(loaded_df) == [(1, "a", 2.0), (5, "d", None)]
    rejected = read_report(tmp_path / "out/rejected_lines")
    assert dict(zip(rejected.file_name, rejected.line_text)) == {
        "may 1+.csv": "x,b,3",
        "june.csv": "#,c,4",
    }


@pytest.mark.parametrize("is_inferred", [False, True])
def test_line_counts_reconcile_with_source_files(spark, tmp_path, is_inferred):
    header = "id,note,amount"
    files = {
        "may/a.csv": [header, "1,a,2", "", "   ", "\t", "1,a"],
        "june/a.csv": [header, header, "2,b,3", "", header],
    }
    write_tree(
        tmp_path,
        {name: "\r\n".join(lines).encode("utf-8-sig") for name, lines in files.items()},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20"}):
        scan_args = spark, str(tmp_path)
        parsed = (
            scan_csv_inferred(*scan_args)
            if is_inferred
            else scan_csv_null_tokens(*scan_args, LAYOUT)
        )
        rejected_rows = collect_sorted_rows(parsed.rejected.drop("reason"))
        accepted_count = parsed.accepted.count()
    repeated_headers = [] if is_inferred else [("june/a.csv", header)] * 2
    assert rejected_rows == [
        *repeated_headers,
        ("may/a.csv", "\t"),
        ("may/a.csv", "   "),
        ("may/a.csv", "1,a"),
    ]
    assert len(files) + 2 + len(rejected_rows) + accepted_count == sum(
        map(len, files.values())
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_line_breaks_in_quoted_fields(spark, tmp_path, ending):
    rng, alphabet = random.Random(4), 'a,"\\ #\né' + "\r" * (ending == "\n")
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 8))), n / 8)
        for n in range(2000)
    ]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [LAYOUT.columns, (1, "a\nb"), ("x", "c\nd", 2), *rows]
        )
    parsed = scan_csv_null_tokens(spark, str(tmp_path), LAYOUT, multi_line=True)
    assert collect_sorted_rows(parsed.accepted) == rows
    assert collect_sorted_rows(parsed.rejected.drop("reason")) == [
        ("a.csv", '1,"a\nb"'),
        ("a.csv", 'x,"c\nd",2'),
    ]


def test_header_mismatch_raises_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note,amount\n1,a,2\n")
    (tmp_path / "b.csv").write_text("amount,note,id\n1,a,2\n")
    with pytest.raises(ValueError, match="header"):
        scan_csv_null_tokens(spark, str(tmp_path), LAYOUT).accepted.collect()
    with pytest.raises(ValueError, match="note"):
        scan_csv_null_tokens(
            spark,
            str(tmp_path / "a.csv"),
            CsvLayout({"id": "int", "amount": "int"}, []),
        )


def test_type_inference_widens_on_single_value_and_ignores_null_tokens(spark):
    lines = [
        "1,1,1,NA,1",
        "#N/A,2e3,x,,9223372036854775808",
        '"3",null,3,None,1',
        "too,few",
    ]
    inferred_df = infer_types(
        create_lines_df(spark, lines), list("abcde"), DEFAULT_MISSING_TOKENS
    )
    assert [row[1:] for row in collect_sorted_rows(inferred_df)] == [
        ("a", "bigint", 1),
        ("b", "double", 1),
        ("c", "string", 0),
        ("d", "double", 3),
        ("e", "double", 0),
    ]


def test_type_inference_reports_all_columns_for_empty_input(spark):
    assert collect_sorted_rows(
        infer_types(create_lines_df(spark, []), ["a"], [""])
    ) == [(0, "a", "double", 0)]


def test_reads_csv_with_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",a.b,day\n0,NA,2024-01-01\n1,2.5,n/a\n")
    accepted_df = scan_csv_inferred(spark, str(tmp_path)).accepted
    assert accepted_df.dtypes == [
        ("_c0", "bigint"),
        ("a.b", "double"),
        ("day", "string"),
    ]
    assert collect_sorted_rows(accepted_df) == [(0, None, "2024-01-01"), (1, 2.5, None)]
