"""Extract date parts from timestamps and date strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import quoted


def date_and_hour(column: str) -> tuple[Column, Column]:
    """Return the date and hour (0 to 23) of a timestamp. Timezone-naive timestamps keep their wall-clock time."""
    return F.to_date(column), F.hour(column)


def leading_date(column: str) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of a string, returning null if it is not a valid date."""
    prefix = f"left({quoted(column)}, 10)"
    # A cast alone is too lenient: it also accepts '2024', '2024-1-5' and padded strings.
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return F.expr(f"IF({prefix} RLIKE '{pattern}', try_cast({prefix} AS DATE), NULL)")


def day_of_year(column: str) -> Column:
    """Return the day of the year (1 to 366) of a string's date prefix, or null if it is malformed."""
    return F.dayofyear(leading_date(column))
