"""Generic helpers for referencing, hashing and formatting columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

ColumnOrName = Column | str

# Enough optional decimal places to format the smallest double without scientific notation.
PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def column(value: ColumnOrName) -> Column:
    """Return a Column, quoting names so that dots are not parsed as nested field access."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of a string, for use as a compact shuffle key."""
    return F.unhex(F.sha2(column(text), 256))


def format_as_string(value: ColumnOrName, data_type: DataType) -> Column:
    """Format a value for display. Doubles use their shortest form without scientific notation."""
    if not isinstance(data_type, DoubleType):
        return column(value).cast("string")
    # Adding zero normalizes -0.0 to 0.0.
    value = column(value) + 0.0
    text = value.cast("string")
    plain_decimal = F.call_function("format_number", value, F.lit(PLAIN_DECIMAL_FORMAT))
    return F.when(text.contains("E"), plain_decimal).otherwise(text)


def is_non_blank(text: ColumnOrName) -> Column:
    """Check whether a string contains a non-whitespace character."""
    return column(text).rlike(r"(?U)\S")


def first_or_default(values: ColumnOrName, default: str = "Unknown") -> Column:
    """Return the first element of an array, or ``default`` if the array is null or empty."""
    values = column(values)
    return F.when(F.size(values) > 0, F.get(values, 0)).otherwise(default)
