"""Quoting and escaping helpers for generated SQL expressions.

Expressions that repeat for dozens of columns or hundreds of category levels are built as SQL strings,
which costs one JVM call per expression instead of one per operator.
"""

import re
from collections.abc import Iterable

Scalar = str | int | float | bool | None

_PLAIN_TEXT = re.compile(r"[\w .,:/#?<>()\[\]+-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL literal")


def literal_list(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def finite_or_null(expression: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"
