import hashlib
import os
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tallyloom.scans import queries, sql
from tests.pictures import encode_png, random_image
from tests.support import read_table, collect_sorted_rows, write_table

QUERIES = {
    queries.manifest: sql.MANIFEST,
    queries.class_counts: sql.CLASS_COUNTS,
    queries.label_encoding: sql.LABEL_ENCODING,
}

GREY = random_image(6, 4, 1)
COLOURED = random_image(3, 5, 4)
SCANS = {
    "data/a/scan (1).v2.txt": GREY[..., [0, 0, 0]],
    "data/A/.hidden": COLOURED[..., :3],
}

# The corrupt files are synthetic test data.
UNREADABLE_FILES = {
    "data/a/empty.png": b"",
    "data/a/cut.png": encode_png(GREY)[:-20],
    "data/01/notes.png": b"text",
}
MISPLACED_PATHS = [
    "data/loose.png",
    "data/a/old/x.png",
    "data/train_test_val/x.png",
    "Data/a/x.png",
]
EDGE_CASE_FILES = (
    dict(zip(SCANS, map(encode_png, (GREY, COLOURED))))
    | UNREADABLE_FILES
    | dict.fromkeys(MISPLACED_PATHS, encode_png(GREY))
)
FILTERS = np.random.default_rng(5).normal(0, 0.02, (2, 2523))


def test_split_sizes_match_reported_class_counts(spark, data_dir):
    holdout_df = queries.validation_holdout(spark, data_dir)
    assert collect_sorted_rows(holdout_df.drop("split_name")) == collect_sorted_rows(
        queries.stratified_split(spark, data_dir)
    )
    splits = holdout_df.toPandas()
    split_counts = Counter(zip(splits.label, splits.first_split))
    for label, _, _, *expected_sizes in collect_sorted_rows(
        queries.class_counts(spark, data_dir)
    ):
        assert [
            split_counts[label, split_name] for split_name in ("train", "test", "val")
        ] == expected_sizes
    assert (splits.split_name == "val").sum() == (
        splits.first_split != "test"
    ).sum() // 9


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def assert_valid_curves(curves):
    assert len(curves) == 7 * 2 * 4
    metrics = curves.pivot(
        index="round_no", columns=["split_name", "metric"], values="metric_value"
    )
    assert metrics["val", "accuracy"].max() > 0.8
    best_rounds = curves[curves.is_best].set_index("metric").round_no.to_dict()
    assert (
        best_rounds
        == metrics["val"].assign(loss=-metrics["val", "loss"]).idxmax().to_dict()
    )
    return metrics
