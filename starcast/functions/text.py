"""Strict field splitting and number parsing. Malformed input yields null instead of failing the job."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, regexp_replace, split, trim, when

_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def split_fixed(text: Column, separator: str, n_fields: int) -> list[Column]:
    """Split text into exactly `n_fields` fields. Missing fields are ''; extra separators stay in the last field."""
    parts = split(text, re.escape(separator), n_fields)
    return [coalesce(get(parts, index), lit("")) for index in range(n_fields)]


def plain_integer(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, ignoring surrounding spaces."""
    return when(text.rlike(r"\A *+[0-9]{1,18} *+\z"), text.try_cast("long"))


def plain_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double, ignoring surrounding spaces."""
    return when(text.rlike(r"\A *+[0-9]++(\.[0-9]++)? *+\z"), text.try_cast("double"))


def scientific_decimal(text: Column) -> Column:
    """Parse an ASCII number with an optional sign and exponent as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def scientific_integer(text: Column) -> Column:
    """Parse a number such as `2e+09` as a bigint, or return null unless it is exactly a 64-bit integer.

    A double would lose precision on long ids, so the text is rounded by casting to a decimal. The value
    is an integer if rounding preserves its significant digits.
    """
    significant_digits = trim(regexp_replace(text, "[eE].*|[^0-9]", ""), lit("0"))
    magnitude = F.abs(scientific_decimal(text))
    rounded = text.try_cast("decimal(20, 0)").try_cast("long")
    return (
        when(text.rlike(r"\A[0-9]++\z"), text.try_cast("long"))
        .when((magnitude == 0) & (significant_digits == ""), 0)
        .when(
            magnitude.between(1, 2.0**63),
            when(
                trim(rounded.cast("string"), lit("-0")) == significant_digits, rounded
            ),
        )
    )
