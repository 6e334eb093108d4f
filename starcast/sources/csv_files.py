"""CSV support for training and validation sets: our own lossless format and a legacy export format."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starcast.functions.ratings import MISSING_TEXT, RATING_COLUMNS
from starcast.functions.text import scientific_decimal, scientific_integer
from starcast.sources.delimited import STATUS_OK, ParsedLines
from starcast.sources.inputs import SCHEMAS
from starcast.sources.tables import Table
from starcast.toolkit.reshape import with_columns_evaluated_once

SPLIT_COLUMNS = (*RATING_COLUMNS, "title", "genres")
SPLIT_SCHEMA = f"{SCHEMAS['ratings']}, title string, genres string"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks, so the files are not splittable. Limit their size on write instead.
_ROWS_PER_FILE = 1_000_000

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LABELLED_HEADER_PATTERN = r'\A""(?:,|\z)'


class CsvTable(Table):
    """A table stored as CSV files with headers. Strings round-trip losslessly, and null stays distinct from ''."""

    def _write(
        self, rows: DataFrame, path: str, partition_by: list[str] | None
    ) -> None:
        write_csv(rows, path, partition_by)

    def _read(
        self, base_path: str, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        return read_csv(self.spark, paths, schema, basePath=base_path)


def write_csv(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> None:
    """Append rows to a folder in the `CsvTable` format."""
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).save(
        path, "csv", "append", partition_by
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str = SPLIT_SCHEMA,
    **extra_options: str,
) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    # Null is written as an empty field and '' as a pair of quotes. Spark reads both as null unless
    # `nullValue` is overridden, so set it to a random sentinel that does not occur in the data.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.options(**_CSV_OPTIONS, **options, **extra_options).csv(
        list(paths), schema
    )


def parse_labelled_csv(lines: DataFrame) -> ParsedLines:
    """Parse `raw_line` in the legacy export format: a row label and six values, with `NA` for null.

    Header lines are skipped. Malformed lines that Spark's CSV reader would parse permissively are
    rejected as `bad_quoting`, `field_count` or `bad_number`. The rating scale is not validated.
    """
    line = col("raw_line")
    fields = when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    tokenized_df = with_columns_evaluated_once(
        lines.filter(~line.rlike(_LABELLED_HEADER_PATTERN)),
        {"fields": transform(fields, _unquote_field)},
    )

    raw_values = {
        name: get("fields", index) for index, name in enumerate(SPLIT_COLUMNS, start=1)
    }
    parsers = dict.fromkeys(RATING_COLUMNS, scientific_integer) | {
        "rating": scientific_decimal
    }
    typed_df = with_columns_evaluated_once(
        tokenized_df,
        raw_values | {name: parse(raw_values[name]) for name, parse in parsers.items()},
    )

    status = when(col("fields").isNull(), "bad_quoting")
    status = status.when(size("fields") != len(SPLIT_COLUMNS) + 1, "field_count")
    for name in parsers:
        status = status.when(
            (raw_values[name] != "") & col(name).isNull(), "bad_number"
        )
    return ParsedLines(
        typed_df.select(
            *lines.columns, status.otherwise(STATUS_OK).alias("status"), *SPLIT_COLUMNS
        ),
        SPLIT_COLUMNS,
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_missing = field.isin(MISSING_TEXT, f'"{MISSING_TEXT}"')
    return when(is_missing, None).when(field.startswith('"'), unquoted).otherwise(field)
