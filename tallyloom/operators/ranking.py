"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows in the given order, with a 1-based ``rank_col`` as the first column.

    Each partition keeps only its local top rows, which avoids a global sort and limits the
    ranking window to at most ``k`` rows.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
