"""One-hot encoding of categorical columns and class labels."""

import json
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import literal, literal_list, quoted
from tallyloom.operators.frequencies import value_counts
from tallyloom.plans.partitioning import number_rows
from tallyloom.sources import storage
from tallyloom.sources.tables import create_small_dataframe

# Every encoded row is as wide as the vocabulary, so use frequency encoding above this limit.
MAX_INDICATORS = 100_000

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

Level = int | str


def indicator_name(column: str, level: Level) -> str:
    return f"{column}_{level}"


def indicator(column: str, level: Level) -> str:
    """Return a SQL expression that is 1 if the column equals ``level`` and 0 otherwise."""
    return f"int({quoted(column)} <=> {literal(level)})"


def indicator_array(column: str, levels: Sequence[Level], sql_type: str) -> str:
    """Return SQL for a column's one-hot array, as a single expression regardless of cardinality."""
    return f"transform(array({literal_list(levels)}), _level -> CAST(_level <=> {quoted(column)} AS {sql_type}))"


def level_type(rows: DataFrame, column: str) -> type[Level]:
    """Return the Python type of a categorical column's levels."""
    sql_type = rows.schema[column].dataType.simpleString()
    if sql_type not in ("string", *_INTEGER_TYPES):
        raise TypeError(
            f"A category must be text or an integer code, but {column} is {sql_type}"
        )
    return str if sql_type == "string" else int


def indicator_vocabulary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the :class:`OneHotEncoding` vocabulary with row counts, as a DataFrame with no size limit."""
    int_columns = [name for name in columns if level_type(rows, name) is int]
    levels_df = value_counts(rows, columns).selectExpr(
        "column_name",
        "string(value) AS category_value",
        "row_count",
        f"array_position(array({literal_list(columns)}), column_name) AS column_no",
        f"IF(array_contains(array({literal_list(int_columns)}), column_name), bigint(value), 0) AS number",
    )
    return number_rows(
        levels_df, ["column_no", "number", "category_value"], "position"
    ).selectExpr(
        "column_name",
        "category_value",
        "column_name || '_' || category_value AS indicator_name",
        "int(position) AS indicator_position",
        "row_count",
    )


@dataclass(frozen=True)
class OneHotEncoding:
    """A fitted one-hot encoding. Levels are sorted ascending: integers numerically, strings by code point.

    Nulls and values unseen during fitting are encoded as all zeros.
    """

    levels: Mapping[str, Sequence[Level]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Self:
        """Collect all levels in one pass. Raise ``ValueError`` above ``MAX_INDICATORS`` rather than truncating."""
        level_types = {name: level_type(rows, name) for name in columns}
        level_rows = (
            value_counts(rows, columns)
            .drop("row_count")
            .limit(MAX_INDICATORS + 1)
            .collect()
        )
        if len(level_rows) > MAX_INDICATORS:
            raise ValueError(
                f"{list(columns)} have over {MAX_INDICATORS} levels; use frequency encoding"
            )
        levels = {name: [] for name in columns}
        for column, value in level_rows:
            levels[column].append(level_types[column](value))
        return cls({name: sorted(values) for name, values in levels.items()})

    @property
    def names(self) -> list[str]:
        return [indicator_name(*source) for source in self._sources()]

    def column_names(self, rows: DataFrame) -> list[str]:
        """Return :attr:`names` as collision-free output column names for ``rows``.

        Spark column names are case-insensitive. A colliding name is suffixed with a checksum of its
        column and level, so the suffix is stable regardless of which other levels exist.
        """
        name_counts = Counter(
            map(_fold_case, [*self._other_columns(rows), *self.names])
        )
        return [
            (
                name
                if name_counts[_fold_case(name)] == 1
                else f"{name}_{zlib.crc32(json.dumps(source).encode()):08x}"
            )
            for name, source in zip(self.names, self._sources())
        ]

    def mapping(self, rows: DataFrame) -> DataFrame:
        """Map each indicator column produced by :meth:`transform` to its source column and value."""
        entries = enumerate(zip(self._sources(), self.column_names(rows)))
        return create_small_dataframe(
            rows.sparkSession,
            [
                (column, str(level), position, name)
                for position, ((column, level), name) in entries
            ],
            "column_name string, category_value string, indicator_position int, stored_name string",
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Drop the categorical columns and append one 0/1 column per level, named by :meth:`column_names`."""
        keep_columns = self._other_columns(rows)
        exprs = [indicator(*source) for source in self._sources()]
        return rows.selectExpr(*map(quoted, keep_columns), *exprs).toDF(
            *keep_columns, *self.column_names(rows)
        )

    def indicators(self) -> Column:
        """Return all indicators as one array, in the order of :attr:`names`."""
        array_exprs = [
            indicator_array(column, levels, "INT")
            for column, levels in self.levels.items()
        ]
        return F.expr(f"concat({', '.join(array_exprs)})")

    def hot_names(self) -> Column:
        """Return the names of the indicators set to 1, as an array in the order of :attr:`names`."""
        name_exprs = [
            f"IF({quoted(column)} IN ({literal_list(levels)}), {literal(f'{column}_')} || {quoted(column)}, NULL)"
            for column, levels in self.levels.items()
            if levels
        ]
        return F.expr(
            f"array_compact(CAST(array({', '.join(name_exprs)}) AS ARRAY<STRING>))"
        )

    def unseen_count(self) -> Column:
        """Count the columns in each row whose value was not seen during fitting."""
        conditions = [
            (
                f"{quoted(column)} NOT IN ({literal_list(levels)})"
                if levels
                else f"{quoted(column)} IS NOT NULL"
            )
            for column, levels in self.levels.items()
        ]
        return F.expr(" + ".join(f"IF({condition}, 1, 0)" for condition in conditions))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, storage.join(path, "levels.json"), self.levels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(storage.read_json(spark, storage.join(path, "levels.json")))

    def _sources(self) -> list[tuple[str, Level]]:
        return [
            (column, level)
            for column, levels in self.levels.items()
            for level in levels
        ]

    def _other_columns(self, rows: DataFrame) -> list[str]:
        return [name for name in rows.columns if name not in self.levels]


def one_hot_encode(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with a ``<column>_<level>`` indicator for every level found in ``rows``."""
    return OneHotEncoding.fit(rows, columns).transform(rows)


@dataclass(frozen=True)
class ClassNames:
    """Class names sorted by code point. Each class is indexed by its zero-based position."""

    names: Sequence[str]

    @classmethod
    def fit(cls, rows: DataFrame, label_col: str) -> Self:
        return cls(OneHotEncoding.fit(rows, [label_col]).levels[label_col])

    def index(self, label_col: Column | str) -> Column:
        """Return the index of a class name, or -1 if it is unknown."""
        label_col = F.col(label_col) if isinstance(label_col, str) else label_col
        return (F.array_position(self._array(), label_col) - 1).cast("int")

    def name(self, index: Column) -> Column:
        """Return the class name at the given index."""
        return F.get(self._array(), index)

    def _array(self) -> Column:
        return F.expr(f"CAST(array({literal_list(self.names)}) AS ARRAY<STRING>)")


def encode_labels(rows: DataFrame, label_col: str, classes: ClassNames) -> DataFrame:
    """Add each label's ``class_index`` and its ``one_hot`` target."""
    one_hot = F.expr(indicator_array(label_col, classes.names, "INT"))
    return rows.withColumns(
        {"class_index": classes.index(label_col), "one_hot": one_hot}
    )


def _fold_case(name: str) -> str:
    """Fold case per character like the JVM's case-insensitive comparison, so the German sharp s is not 'ss'."""
    return "".join(
        (char.upper() if len(char.upper()) == 1 else char).lower()[0] for char in name
    )
