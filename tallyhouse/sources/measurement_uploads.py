"""Parser for measurement uploads. Each file is a single JSON array of objects and is not splittable."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import finite_or_null
from tallyhouse.functions.times import parse_iso_timestamp
from tallyhouse.sources.datasets import MEASUREMENTS
from tallyhouse.sources.file_loads import FileFormat

JSON_KEYS = MEASUREMENTS.names_in_files
# Variants preserve each value's JSON type, so strings are never coerced to numbers.
RECORD_SCHEMA = (
    f"struct<{', '.join(f'`{key}`: variant' for key in JSON_KEYS.values())}>"
)
ENVELOPE_SCHEMA = f"parts array<array<{RECORD_SCHEMA}>>, damaged string"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_bodies(files: DataFrame) -> DataFrame:
    """Return one record per object with ``status`` 'ok' or 'bad_field', or one 'bad_file' row per malformed file.

    Missing keys and JSON nulls become null. Invalid values also become null and flag the record as 'bad_field'.
    A file is malformed unless it is a complete array of objects.
    """
    status, record = F.col("status"), F.col("record")
    arrays = _parse_arrays(files)
    records = arrays.select(
        "file_id",
        F.explode(F.coalesce("records", F.array(F.lit(None)))).alias("record"),
    )
    with_json_types = records.withColumns(
        {
            f"{name}_kind": F.schema_of_variant(record[key])
            for name, key in JSON_KEYS.items()
        }
    )

    def extract_field(name: str, json_type_pattern: str, spark_type: str) -> Column:
        return F.when(
            F.col(f"{name}_kind").rlike(f"^({json_type_pattern})"),
            record[JSON_KEYS[name]].try_cast(spark_type),
        )

    typed_df = with_json_types.withColumns(
        {
            "numeric_value": finite_or_null(
                extract_field("numeric_value", "BIGINT|DECIMAL|DOUBLE", "double")
            ),
            "measured_at": parse_iso_timestamp(
                extract_field("measured_at", "STRING", "string")
            ),
            "string_value": extract_field("string_value", "STRING", "string"),
        }
    )
    has_invalid_field = reduce(
        operator.or_,
        [F.isnull(name) & (F.col(f"{name}_kind") != "VOID") for name in JSON_KEYS],
    )
    status_expr = (
        F.when(record.isNull(), "bad_file")
        .when(has_invalid_field, "bad_field")
        .otherwise("ok")
    )
    return typed_df.withColumn("status", status_expr).select(
        "file_id", status, *JSON_KEYS
    )


def _parse_arrays(files: DataFrame) -> DataFrame:
    """Parse each file into a ``records`` array, or null if the file is malformed.

    ``from_json`` ignores trailing content and accepts a single object as an array. The body is therefore
    wrapped in an envelope and followed by a checksum sentinel, which is reached only if nothing trails the array.
    """
    body = F.col("content").cast("string")
    parts = F.col("envelope.parts")
    checksum = F.xxhash64(body)
    wrapped = F.concat(
        F.lit('{"parts":['),
        body,
        F.lit(',[{"numeric":'),
        checksum.cast("string"),
        F.lit("}]]}"),
    )
    parsed = files.select(
        "file_id",
        checksum.alias("checksum"),
        F.from_json(wrapped, ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS).alias("envelope"),
    )
    records = F.get(parts, 0)
    sentinel = F.get(F.get(parts, 1), 0)
    is_complete = F.isnull("envelope.damaged") & (
        sentinel["numeric"].try_cast("bigint") == F.col("checksum")
    )
    return parsed.select(
        "file_id",
        F.when(is_complete & F.forall(records, F.isnotnull), records).alias("records"),
    )


MEASUREMENT_UPLOAD_FORMAT = FileFormat(
    {"wholetext": "true"},
    parse_bodies,
    accepted="status = 'ok'",
    # Without this, a duplicate key nested in one invalid value would make the whole file unparseable.
    settings={"spark.sql.variant.allowDuplicateKeys": "true"},
)
