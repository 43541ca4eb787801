"""Missing-value predicates. Each export defines which values count as missing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tallyloom.functions.sql_text import literal_list, quoted

# Null markers commonly written by CSV tools.
DEFAULT_MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_missing_sql(field: StructField, tokens: Sequence[str] = ()) -> str:
    """Build a SQL predicate that is true where the column is null, NaN or an exact match for a string in ``tokens``."""
    name = quoted(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"({name} IS NULL OR isnan({name}))"
    if isinstance(field.dataType, StringType) and tokens:
        return f"({name} IS NULL OR {name} IN ({literal_list(tokens)}))"
    return f"({name} IS NULL)"


def is_complete(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = ()
) -> Column:
    """Return true where none of the columns has a missing value. The result is never null."""
    schema = df.schema
    predicates = [f"NOT {is_missing_sql(schema[column], tokens)}" for column in columns]
    return F.expr(" AND ".join(predicates) or "true")
