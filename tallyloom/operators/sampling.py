"""Exact-size random sampling and splitting without shuffling the input rows.

Each row gets a pseudo-random value from a seeded hash of its key. A split of exactly *k* rows consists
of the rows with the *k* smallest hashes, so only the cutoff hash is needed. It is found by building a
histogram of the hashes and iteratively refining the bucket that contains it. Rows are then compared
with the cutoffs in their existing partitions. No class is ever sorted or collected into a single task,
regardless of its size, and the result is independent of row order and partitioning.

Keys should be unique. Rows with the same key land in the same split, so sizes can be off by the
number of duplicates.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED, RANDOM_BITS, random_int64
from tallyloom.functions.sql_text import Scalar, literal, literal_list
from tallyloom.operators.ranking import top_rows
from tallyloom.plans.lookup import Lookup
from tallyloom.plans.partitioning import number_rows

# Each pass splits a hash range into 2 ** ZOOM_BITS buckets, until a bucket is small enough to rank in one task.
ZOOM_BITS = 10
MAX_RANKED_DRAWS = 1_000_000

# Samples up to this size use a single-pass top-k on the hash. Both strategies select the same rows.
MAX_TOP_ROWS = 10_000

HOLDOUT_SEED = 123

# Per class, 80% of ``row_count`` goes to train and half of the remainder to test, both rounded down.
STRATIFIED_TRAIN_ROWS = "(row_count * 4 div 5)"
STRATIFIED_TEST_ROWS = f"((row_count - {STRATIFIED_TRAIN_ROWS}) div 2)"


def assign_parts(
    rows: DataFrame,
    key_hash: Column,
    boundaries: Sequence[str],
    output_col: str,
    stratum_col: str | None = None,
    population: DataFrame | None = None,
) -> DataFrame:
    """Randomly split each stratum into exact-size parts and add the 0-based part index as ``output_col``.

    ``boundaries`` are the cumulative row counts at which each part but the last ends, given as SQL
    expressions over the stratum's size (``row_count``) and value (``stratum``). Sizes are computed on
    ``population``, which defaults to ``rows``. It can be a subset of ``rows``, or a table with the
    same keys and strata that is cheaper to scan.
    """
    strata = F.col(stratum_col) if stratum_col else F.lit(0)
    population = rows if population is None else population
    cutoffs_df = _find_cutoffs(
        population.select(strata.alias("stratum"), key_hash.alias("draw")), boundaries
    )
    if stratum_col:
        with_cutoffs_df = Lookup.measure(cutoffs_df).attach(
            rows, strata, "stratum", {"cutoffs": "_cutoffs"}, match_null=True
        )
    else:
        cutoffs = [cutoff for row in cutoffs_df.collect() for cutoff in row.cutoffs]
        with_cutoffs_df = rows.withColumn(
            "_cutoffs", F.lit(cutoffs).cast("array<bigint>")
        )
    cutoff_flags = [
        F.when(key_hash >= F.get("_cutoffs", index), 1).otherwise(0)
        for index in range(len(boundaries))
    ]
    return with_cutoffs_df.withColumn(output_col, sum(cutoff_flags)).drop("_cutoffs")


def train_test_split(
    rows: DataFrame, key: str, test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``ceil(test_fraction * N)`` rows and 'train' for the rest."""
    split_df = assign_parts(
        rows,
        random_int64(key, seed, "split"),
        [_ceil_share(test_fraction)],
        "split_name",
    )
    return _name_parts(split_df, "test", "train")


def stratified_split(
    rows: DataFrame,
    key: str,
    label_col: str,
    seed: int = DEFAULT_SEED,
    population: DataFrame | None = None,
) -> DataFrame:
    """Add ``split_name``, splitting each class into 'train' (80%), 'test' (10%) and 'val' (the remainder)."""
    boundaries = [
        STRATIFIED_TRAIN_ROWS,
        f"{STRATIFIED_TRAIN_ROWS} + {STRATIFIED_TEST_ROWS}",
    ]
    split_df = assign_parts(
        rows,
        random_int64(key, seed, "stratified split"),
        boundaries,
        "split_name",
        label_col,
        population,
    )
    return _name_parts(split_df, "train", "test", "val")


def merge_splits(rows: DataFrame) -> DataFrame:
    """Merge the 'train' and 'val' splits by setting their ``split_name`` to 'train_val'."""
    return rows.replace(
        {"train": "train_val", "val": "train_val"}, subset=["split_name"]
    )


def validation_holdout(
    rows: DataFrame,
    key: str,
    share: float = 1 / 9,
    seed: int = HOLDOUT_SEED,
    population: DataFrame | None = None,
) -> DataFrame:
    """Reassign ``split_name`` for the M non-test rows: 'val' for ``floor(share * M)`` and 'train' for the rest."""
    train_val_df = (rows if population is None else population).where(
        "split_name != 'test'"
    )
    split_df = assign_parts(
        rows,
        random_int64(key, seed, "holdout"),
        [_floor_share(share)],
        "_part",
        population=train_val_df,
    )
    new_split_name = F.expr(
        "CASE WHEN split_name = 'test' THEN 'test' WHEN _part = 0 THEN 'val' ELSE 'train' END"
    )
    return split_df.withColumn("split_name", new_split_name).drop("_part")


def stratified_folds(
    rows: DataFrame, key: str, label_col: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 0-based ``fold_no``. Within each class, fold sizes differ by at most one row."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {folds}")
    boundaries = [_ceil_share(fold / folds) for fold in range(1, folds)]
    return assign_parts(
        rows, random_int64(key, seed, "folds"), boundaries, "fold_no", label_col
    )


def mark_undersample(
    rows: DataFrame, key: str, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_kept``, flagging a random sample of each class equal in size to the minority class."""
    minority_count, _ = _find_minority_class(rows, label_col)
    split_df = assign_parts(
        rows,
        random_int64(key, seed, "undersample"),
        [str(minority_count)],
        "is_kept",
        label_col,
    )
    return split_df.withColumn("is_kept", F.col("is_kept") == 0)


def undersample(
    rows: DataFrame, key: str, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows flagged by :func:`mark_undersample`, with their original columns."""
    return mark_undersample(rows, key, label_col, seed).where("is_kept").drop("is_kept")


def balanced_halves(
    rows: DataFrame, key: str, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: a 50/50 'train'/'test' split of a two-class :func:`undersample`; other rows are 'unused'."""
    minority_count, minority_label = _find_minority_class(rows, label_col)
    # If the count is odd, the extra row goes to 'test' for the minority class and to 'train' for the majority class.
    boundaries = [
        f"({minority_count}L + int(stratum <=> {literal(minority_label)})) div 2",
        str(minority_count),
    ]
    split_df = assign_parts(
        rows,
        random_int64(key, seed, "undersample"),
        boundaries,
        "split_name",
        label_col,
    )
    return _name_parts(split_df, "test", "train", "unused")


def sample_n(
    rows: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, and prepend a 1-based ``draw_no`` column."""
    key_hash = random_int64(key, seed, "sample")
    if size <= MAX_TOP_ROWS:
        return top_rows(rows, [key_hash], size, "draw_no")
    sampled_df = (
        assign_parts(rows, key_hash, [str(size)], "_part")
        .where("_part = 0")
        .withColumn("_draw", key_hash)
    )
    numbered_df = number_rows(sampled_df, ["_draw"], "_number")
    return numbered_df.selectExpr("int(_number + 1) AS draw_no", "*").drop(
        "_part", "_draw", "_number"
    )


def _find_cutoffs(hashes_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Return each stratum's ``row_count`` and ``cutoffs``, the hash of the first row after each boundary."""
    shift = RANDOM_BITS - ZOOM_BITS
    ranges_df = _filter_ranges_containing_rank(
        hashes_df.groupBy("stratum", F.expr(f"shiftright(draw, {shift}) AS range"))
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY stratum) AS row_count")
        .selectExpr(
            "*", f"posexplode(array({', '.join(boundaries)})) AS (boundary, rank)"
        )
    )
    while shift:
        candidate_ranges = Lookup.measure(
            ranges_df.withColumnRenamed("stratum", "_stratum")
        )
        is_in_range = F.expr(
            f"stratum <=> _stratum AND shiftright(draw, {shift}) = range"
        )
        is_last_pass = not candidate_ranges.table.where(
            f"count > {MAX_RANKED_DRAWS}"
        ).take(1)
        shift = 0 if is_last_pass else max(shift - ZOOM_BITS, 0)
        ranges_df = _filter_ranges_containing_rank(
            hashes_df.join(candidate_ranges.join_side(), is_in_range)
            .groupBy(
                "stratum",
                "row_count",
                "boundary",
                "rank",
                F.expr(f"shiftright(draw, {shift}) AS range"),
            )
            .count()
        )
    return ranges_df.groupBy("stratum", "row_count").agg(
        F.expr("collect_list(range) AS cutoffs")
    )


def _filter_ranges_containing_rank(histogram_df: DataFrame) -> DataFrame:
    """Keep the hash range containing each boundary's ``rank``, and make ``rank`` relative to that range."""
    preceding_count_expr = (
        "sum(count) OVER (PARTITION BY stratum, boundary ORDER BY range) - count"
    )
    return histogram_df.withColumn(
        "rank", F.expr(f"rank - ({preceding_count_expr})")
    ).where("rank >= 0 AND rank < count")


def _find_minority_class(rows: DataFrame, label_col: str) -> tuple[int, Scalar]:
    """Return the row count and label of the minority class."""
    return rows.groupBy(label_col).count().select("count", label_col).orderBy(
        "count", label_col
    ).first() or (0, None)


def _name_parts(split_df: DataFrame, *names: str) -> DataFrame:
    return split_df.withColumn(
        "split_name", F.expr(f"array({literal_list(names)})[split_name]")
    )


def _floor_share(share: float) -> str:
    """Build SQL for ``floor(share * row_count)`` using integer arithmetic, since 0.29 * 100 < 29 in floating point."""
    if not 0 <= share <= 1:
        raise ValueError("A share must lie between 0 and 1")
    fraction = Fraction(share).limit_denominator(100_000)
    return f"(row_count * {fraction.numerator} div {fraction.denominator})"


def _ceil_share(share: float) -> str:
    return f"(row_count - {_floor_share(1 - share)})"
