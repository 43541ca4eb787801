"""One-hot encoding of encounters into a wide table with a named 0/1 column per category value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import quoted
from tallyloom.operators.indicators import OneHotEncoding
from tallyloom.plans.lookup import Lookup
from tallyloom.readmission.encounters import (
    CATEGORICAL_COLUMNS,
    KEY,
    with_missing_as_null,
)
from tallyloom.sources.outputs import write_table


def store_one_hot(
    encounters_df: DataFrame, output_uri: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the one-hot encoded ``encounters`` table and its column mapping, ``indicators``.

    A missing category is encoded as all zeros. Non-categorical columns come first, unchanged.
    """
    encoding = OneHotEncoding.fit(
        with_missing_as_null(encounters_df), CATEGORICAL_COLUMNS
    )
    wide_df = write_table(encoding.transform(encounters_df), output_uri, "encounters")
    return wide_df, write_table(
        encoding.mapping(encounters_df), output_uri, "indicators"
    )


def unpivot_active_indicators(wide_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Unpivot a stored wide table to one row per indicator equal to 1, joined with its mapping entry."""
    sorted_names = F.sort_array(
        F.collect_list(F.struct("indicator_position", "stored_name"))
    ).stored_name
    indicator_groups = (
        mapping_df.groupBy("column_name")
        .agg(F.min("indicator_position"), sorted_names)
        .collect()
    )
    position_exprs = [
        f"nullif(array_position(array({', '.join(map(quoted, indicator_cols))}), 1), 0) + {start_position - 1}"
        for _, start_position, indicator_cols in indicator_groups
    ]
    active_df = wide_df.selectExpr(
        KEY,
        f"explode(CAST(array({', '.join(position_exprs)}) AS ARRAY<INT>)) AS indicator_position",
    )
    return active_df.join(
        Lookup.measure_stored(mapping_df).join_side(), "indicator_position"
    ).select(KEY, *mapping_df.columns)
