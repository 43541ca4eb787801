"""Joins between a large, skewed table and a lookup table of unknown size."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import quoted
from tallyloom.plans.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is broadcast only if its measured size is within the broadcast limits."""

    table: DataFrame
    is_small: bool

    @classmethod
    def measure(cls, df: DataFrame) -> Self:
        """Create a lookup, held in memory if it fits the broadcast limits and materialized to scratch otherwise."""
        lookup = cls.measure_stored(df)
        return (
            lookup
            if lookup.is_small
            else cls(materialize(df, "lookup"), is_small=False)
        )

    @classmethod
    def measure_stored(cls, df: DataFrame) -> Self:
        """Like :meth:`measure`, but without materializing large tables. Use for tables that are cheap to re-read."""
        head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES:
            return cls(df.sparkSession.createDataFrame(head, df.schema), is_small=True)
        return cls(df, is_small=False)

    def where(self, condition: Column | str) -> Self:
        """Filter the lookup. A large lookup is measured again, since the result may be small enough to broadcast."""
        filtered_df = self.table.where(condition)
        return (
            type(self)(filtered_df, is_small=True)
            if self.is_small
            else self.measure_stored(filtered_df)
        )

    def join_side(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small."""
        return F.broadcast(self.table) if self.is_small else self.table

    def attach(
        self,
        rows: DataFrame,
        join_key: Column,
        key: str,
        values: Mapping[str, str],
        match_null: bool = False,
    ) -> DataFrame:
        """Left join lookup columns onto ``rows``, matching ``join_key`` to the lookup's ``key`` column.

        ``values`` maps lookup columns to their output names. Lookup keys must be unique. The lookup's
        ``row_count`` column gives each key's frequency and is used to detect hot keys in a large lookup.
        """
        value_exprs = [
            f"{quoted(column)} AS {quoted(alias)}" for column, alias in values.items()
        ]
        join_condition = (
            join_key.eqNullSafe(F.col("_key"))
            if match_null
            else join_key == F.col("_key")
        )
        if self.is_small:
            lookup_df = self.table.selectExpr(f"{quoted(key)} AS _key", *value_exprs)
            return rows.join(F.broadcast(lookup_df), join_condition, "left").drop(
                "_key"
            )
        lookup_df = self.table.selectExpr(
            f"{quoted(key)} AS _key",
            "row_count",
            f"struct({', '.join(value_exprs)}) AS _entry",
        )
        return _skew_join(rows, join_key, lookup_df, join_condition)


def _skew_join(
    rows: DataFrame, join_key: Column, lookup_df: DataFrame, join_condition: Column
) -> DataFrame:
    """Use a broadcast join for the hot keys and a shuffle join for the long tail.

    A key is hot if it accounts for more than ``1 / MAX_HOT_KEYS`` of all rows, which bounds the
    broadcast size. Rows matched by the broadcast join and rows with a null key are distributed evenly
    across shuffle partitions to avoid skew. Keys that are hot only in new data are left to adaptive
    query execution (AQE), which splits skewed join partitions.
    """
    total_rows = lookup_df.agg(F.sum("row_count")).first()[0] or 0
    is_hot = (F.col("row_count") > total_rows / MAX_HOT_KEYS) | F.isnull("_key")
    hot_df = lookup_df.where(is_hot).select("_key", "_entry")
    tail_df = lookup_df.where(~is_hot).selectExpr(
        "_key AS _tail_key", "_entry AS _tail_entry"
    )

    def hash_key(key: Column) -> Column:
        return F.xxhash64(key.cast(tail_df.schema["_tail_key"].dataType))

    is_matched_or_null = F.isnotnull("_entry") | join_key.isNull()
    shuffle_key = F.when(
        is_matched_or_null, F.xxhash64(*map(quoted, rows.columns))
    ).otherwise(hash_key(join_key))
    tail_key = F.col("_tail_key")
    return (
        rows.join(F.broadcast(hot_df), join_condition, "left")
        .join(
            tail_df,
            (shuffle_key == hash_key(tail_key)) & (join_key == tail_key),
            "left",
        )
        .withColumn("_entry", F.coalesce("_entry", "_tail_entry"))
        .select(*map(quoted, rows.columns), "_entry.*")
    )
