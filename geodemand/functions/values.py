"""Column helpers for missing-value checks, number parsing and address normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# A plain decimal with optional surrounding spaces. Exponents, decimal commas and "NaN" do not match.
NUMBER_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def has_text(name: str) -> Column:
    """Check that a string column is neither null nor empty. Whitespace-only strings count as non-empty."""
    return F.expr(f"{quoted(name)} IS NOT NULL AND {quoted(name)} <> ''")


def is_finite(name: str) -> Column:
    """Check that a numeric column is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.expr(
        f"{quoted(name)} IS NOT NULL AND abs({quoted(name)}) < double('infinity')"
    )


def is_present(name: str, data_type: DataType) -> Column:
    """Check that a value is not missing (null, empty string, NaN or infinite). The result is never null."""
    if isinstance(data_type, StringType):
        return has_text(name)
    if isinstance(data_type, (DoubleType, FloatType)):
        return is_finite(name)
    return F.isnotnull(quoted(name))


def is_number(text: Column | str) -> Column:
    """Check whether the entire string is a plain decimal number."""
    return F.regexp_like(text, F.lit(rf"\A{NUMBER_PATTERN}\z"))


def parse_number(text: Column | str) -> Column:
    """Parse a plain decimal number as a double, returning null for any other string."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def address_key(address: Column | str) -> Column:
    """Normalize an address by trimming and lowercasing it, returning null if it is blank."""
    return F.lower(F.nullif(F.trim(address), F.lit("")))
