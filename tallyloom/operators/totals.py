"""Grouped aggregations that can be computed incrementally.

Each measure consists of additive sums and a final formula. Partial sums from separate files,
micro-batches or finer-grained groups can be merged later and finalized once, with the same result as a
single pass. Sums are combined map-side before the shuffle, so hot keys add no extra cost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.money import floored_total, money_parts
from tallyloom.functions.sql_text import finite_or_null, quoted


@dataclass(frozen=True)
class Measure:
    """An output column defined by named SQL ``terms`` to sum and a ``formula`` over those sums."""

    name: str
    terms: Mapping[str, str]
    formula: str


def row_count(name: str) -> Measure:
    """Build a measure that counts rows."""
    return Measure(name, {name: "1L"}, f"coalesce({name}, 0)")


def finite_sum(name: str, column: str) -> Measure:
    """Build a measure for the unrounded sum of a column's finite values (null if there are none)."""
    return Measure(name, {name: finite_or_null(f"double({quoted(column)})")}, name)


def money_total(name: str, column: str) -> Measure:
    """Build a measure for the exact sum of a monetary column, rounded down to cents."""
    sum_cols = f"{name}_cents", f"{name}_micros", f"{name}_vast"
    return Measure(
        name, dict(zip(sum_cols, money_parts(column))), floored_total(*sum_cols)
    )


@dataclass(frozen=True)
class Totals:
    """An aggregation of measures by grouping keys. Null keys form their own group."""

    keys: Sequence[str]
    measures: Sequence[Measure]

    @property
    def terms(self) -> dict[str, str]:
        return {
            name: term
            for measure in self.measures
            for name, term in measure.terms.items()
        }

    def sums(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute mergeable partial sums and any ``extra_aggs`` for a batch or streaming DataFrame."""
        sum_exprs = [
            F.expr(f"sum({term}) AS {name}") for name, term in self.terms.items()
        ]
        return df.groupBy(*self.keys).agg(*sum_exprs, *extra_aggs)

    def sums_by_each(
        self, df: DataFrame, grouping_sets: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Compute partial sums for several grouping sets in one scan. Use :meth:`of_grouping` to select one."""
        terms_df = df.selectExpr(
            *map(quoted, self.keys),
            *(f"{term} AS {name}" for name, term in self.terms.items()),
        )
        grouped = terms_df.groupingSets(grouping_sets, *self.keys)
        return grouped.agg(
            *self._sums_of_named_terms(), F.grouping_id().alias("_grouping")
        )

    def of_grouping(self, sums_df: DataFrame, grouping_set: Sequence[str]) -> DataFrame:
        """Filter the output of :meth:`sums_by_each` to one grouping set."""
        grouping_id = sum(
            1 << bit
            for bit, key in enumerate(reversed(self.keys))
            if key not in grouping_set
        )
        return sums_df.where(F.col("_grouping") == grouping_id)

    def merge(self, sums_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge partial sums computed separately or at a finer grain, and compute any ``extra_aggs``."""
        return sums_df.groupBy(*self.keys).agg(
            *self._sums_of_named_terms(), *extra_aggs
        )

    def finish(self, sums_df: DataFrame) -> DataFrame:
        """Replace the partial sums with the final measures. Other columns are appended unchanged."""
        passthrough_cols = [
            name for name in sums_df.columns if name not in {*self.keys, *self.terms}
        ]
        measure_exprs = [
            f"{measure.formula} AS {measure.name}" for measure in self.measures
        ]
        return sums_df.selectExpr(
            *map(quoted, self.keys), *measure_exprs, *map(quoted, passthrough_cols)
        )

    def compute(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute the final measures and any ``extra_aggs`` over the full input."""
        return self.finish(self.sums(df, *extra_aggs))

    def _sums_of_named_terms(self) -> list[Column]:
        return [F.expr(f"sum({name}) AS {name}") for name in self.terms]
