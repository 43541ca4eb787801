"""Approximate aggregations backed by fixed-size sketches."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import literal, literal_list, quoted

# A theta sketch keeps the 2 ** 14 smallest hashes: exact below that cardinality, with 0.8% standard error above it.
THETA_SKETCH_BITS = 14

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
SKETCH_MERGE_GROUPS = 1_000

# The probability of overestimating by more than 0.001 is below (1 / (0.001 * width)) ** depth.
COUNT_MIN_WIDTH = 16_384
COUNT_MIN_DEPTH = 6

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column.

    The estimate depends only on the set of values, not on row order, duplicates or partitioning.
    """
    sketch_exprs = [
        f"theta_sketch_agg({quoted(name)}, {THETA_SKETCH_BITS})" for name in columns
    ]
    count_exprs = [f"count({quoted(name)})" for name in columns]
    partial_agg_df = df.groupBy(
        (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"array({', '.join(sketch_exprs)}) AS sketches"),
        F.expr(f"array({', '.join(count_exprs)}) AS counts"),
    )
    summaries_sql = ", ".join(
        f"""struct({literal(name)} AS column_name, coalesce(sum(counts[{index}]), 0) AS value_count,
                   theta_sketch_estimate(theta_union_agg(sketches[{index}], {THETA_SKETCH_BITS})) AS distinct_estimate)"""
        for index, name in enumerate(columns)
    )
    return partial_agg_df.selectExpr(f"array({summaries_sql}) AS summaries").selectExpr(
        "inline(summaries)"
    )


@dataclass(frozen=True)
class CountMinEncoding:
    """Frequency encoding from one count-min sketch per column (Cormode and Muthukrishnan, 2005).

    The transform needs no join, regardless of cardinality. Frequencies are never underestimated.
    """

    counters: Mapping[str, np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Build the sketches in one pass. Only a fixed number of counters is collected to the driver."""
        sketch_size = COUNT_MIN_DEPTH * COUNT_MIN_WIDTH
        buckets_sql = ", ".join(
            f"IF({quoted(name)} IS NULL, NULL, {index * sketch_size} + {bucket_expr})"
            for index, name in enumerate(columns)
            for bucket_expr in _count_min_bucket_exprs(name)
        )
        exploded_df = df.selectExpr(f"explode(array({buckets_sql})) AS cell").where(
            "cell IS NOT NULL"
        )
        bucket_counts = exploded_df.groupBy("cell").count().toArrow()
        counters = np.zeros(len(columns) * sketch_size, np.int64)
        counters[bucket_counts["cell"].to_numpy()] = bucket_counts["count"].to_numpy()
        return cls(dict(zip(columns, counters.reshape(-1, sketch_size))))

    def transform(self, df: DataFrame, suffix: str) -> DataFrame:
        """Add ``<column><suffix>``, the estimated relative frequency among non-null values. Nulls stay null."""
        return df.withColumns(
            {name + suffix: self._share(name) for name in self.counters}
        )

    def _share(self, column: str) -> Column:
        counters = self.counters[column]
        # Pass the counters as one string literal, which the optimizer constant-folds into an array.
        sketch = F.split(F.lit(",".join(map(str, counters))), ",").cast("array<bigint>")
        counts = F.transform(
            F.expr(f"array({', '.join(_count_min_bucket_exprs(column))})"),
            lambda bucket: sketch[bucket],
        )
        total = int(counters[:COUNT_MIN_WIDTH].sum())
        return F.when(F.isnotnull(quoted(column)), F.array_min(counts) / max(total, 1))


def approx_recall_thresholds(
    positives_df: DataFrame, group_cols: Sequence[str], targets_pct: Sequence[int]
) -> DataFrame:
    """Estimate the inclusive ``probability`` threshold that achieves each recall target in each group."""
    quantiles = literal_list((100 - target) / 100 for target in targets_pct)
    thresholds = F.expr(
        f"percentile_approx(probability, array({quantiles}), {QUANTILE_ACCURACY}) AS thresholds"
    )
    return (
        positives_df.groupBy(*group_cols)
        .agg(F.count("*").alias("positive_count"), thresholds)
        .selectExpr("*", "posexplode(thresholds) AS (position, threshold)")
        .selectExpr(
            *group_cols,
            f"array({literal_list(targets_pct)})[position] AS target_pct",
            "positive_count",
            "threshold",
        )
    )


def _count_min_bucket_exprs(column: str) -> list[str]:
    """Build SQL expressions for a value's bucket index in each row of a count-min sketch."""
    return [
        f"{row * COUNT_MIN_WIDTH} + int(pmod(xxhash64({row}, {quoted(column)}), {COUNT_MIN_WIDTH}))"
        for row in range(COUNT_MIN_DEPTH)
    ]
