"""Parser for point-of-sale CSV exports: ISO-8859-1, a header row, and one invoice line item per line.

Spark's CSV reader silently repairs malformed input, such as stray quotes or separators inside numbers, and drops
lines containing only spaces. Such lines must be quarantined instead, so files are read as text and validated here.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import parse_us_timestamp
from tallyhouse.sources.datasets import RETAIL_LINES
from tallyhouse.sources.file_loads import FileFormat

# Field names and types, in CSV column order.
FIELD_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_time": "timestamp_ntz",
    "unit_price": "decimal(18,2)",
    "customer_id": "bigint",
    "country": "string",
}
# Matches the next field and its trailing comma. A field is either quoted, with inner quotes doubled, or has no quotes.
CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?\d+\z",
    "decimal(18,2)": r"\A[+-]?(?:\d++\.?\d*|\.\d+)\z",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into a record.

    A line is rejected if it has malformed quoting, does not have exactly eight fields, or contains an invalid
    number or timestamp. Its fields are then null and ``raw_line`` holds the original text. Empty fields are null.
    """
    line = F.col("line")
    fields = F.col("fields")
    accepted = F.col("accepted")
    split_df = _decode_lines(lines).withColumn(
        "fields",
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)),
    )
    raw_fields_df = split_df.select(
        "file_id",
        line,
        (
            (F.size(fields) == len(FIELD_TYPES)) & (F.array_join(fields, ",") == line)
        ).alias("well_formed"),
        *[
            _unquote(F.get(fields, position)).alias(f"{name}_text")
            for position, name in enumerate(FIELD_TYPES)
        ],
    )
    typed_df = raw_fields_df.withColumns(
        {
            name: _cast_field(F.col(f"{name}_text"), dtype)
            for name, dtype in FIELD_TYPES.items()
        }
    )
    field_checks = [
        F.isnull(f"{name}_text") | F.isnotnull(name) for name in FIELD_TYPES
    ]
    return typed_df.withColumn(
        "accepted", reduce(operator.and_, field_checks, F.col("well_formed"))
    ).select(
        "file_id",
        accepted,
        *[F.when(accepted, F.col(name)).alias(name) for name in FIELD_TYPES],
        F.when(~accepted, line).alias("raw_line"),
    )


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Decode non-empty lines and strip the carriage return left by CRLF line endings."""
    text = F.regexp_replace(F.decode("content", RETAIL_LINES.encoding), r"\r\z", "")
    return lines.filter(~F.col("content").isin(b"", b"\r")).select(
        "file_id", text.alias("line")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype in NUMBER_PATTERNS:
        return F.when(text.rlike(NUMBER_PATTERNS[dtype]), text.try_cast(dtype))
    return parse_us_timestamp(text) if dtype == "timestamp_ntz" else text


TILL_EXPORT_FORMAT = FileFormat(
    {"lineSep": "\n"}, parse_lines, accepted="accepted", has_header=True
)
