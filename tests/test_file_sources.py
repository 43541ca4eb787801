import numpy as np
import pytest
from pyarrow import fs
from tallyloom.sources.outputs import write_csv_report
from tallyloom.sources.versions import VersionStore
from tests.pictures import write_tree
from tests.support import read_table, collect_sorted_rows

FILES = {
    "loose.txt": b"abc",
    "data/a/.hidden": b"x",
    "data/a/_empty": b"",
    "data/A/odd [1] 50%+:*.png.gz": b"12345",
    "data/a/deep/er/内.PNG": b"yz",
}


def test_csv_report_round_trips_and_overwrites_previous_output(spark, tmp_path):
    rows = [(1, ' a, "b" '), (2, ""), (3, None), (4, "two\nlines\\")]
    (tmp_path / "unrelated.txt").write_text("stays")
    write_csv_report(spark.range(9), str(tmp_path), "notes")
    assert (
        collect_sorted_rows(
            write_csv_report(
                spark.createDataFrame(rows, "n int, note string"),
                str(tmp_path),
                "notes",
            )
        )
        == rows
    )
    assert (tmp_path / "unrelated.txt").exists()


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_csv_report_rejects_unsafe_directory_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        write_csv_report(spark.range(1), str(tmp_path), name)


def test_version_store_ignores_incomplete_versions(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read()
    store.publish(spark.range(1))
    write_tree(tmp_path, {"version=2/part-0.parquet": b"half written"})
    assert collect_sorted_rows(store.read()) == [(0,)]
    assert store.publish(spark.range(5, 6)) == 3
    assert collect_sorted_rows(store.read()) == [(5,)]
