"""Dataset definitions and readers that enforce their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.runtime.workspace import stage
from tallyhouse.sources.writers import JSON_TIME_FORMAT

TEXT_FORMATS = ("csv", "json", "jsonl")
FORMATS = ("parquet", "daily", "table", *TEXT_FORMATS)
# Takes a predicate on ``day`` and returns all matching rows, possibly along with rows from other days.
DaysReader = Callable[[Column], DataFrame]


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


@dataclass(frozen=True)
class Source:
    """The location and format of a job's input.

    ``format`` is ``parquet``, ``daily`` (Parquet partitioned by ``day``, as written by ``write_by_day``),
    ``table`` (a catalog name), ``csv`` (with a header), ``json`` (one array of records per file) or ``jsonl``
    (one record per line). ``options`` are passed to Spark's reader.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )

    @classmethod
    def of(cls, source: Source | str) -> Source:
        """Convert a path to a Parquet source, or return an existing ``Source`` unchanged."""
        return cls(source) if isinstance(source, str) else source

    def read(
        self, spark: SparkSession, schema: str | None = None, encoding: str = "UTF-8"
    ) -> DataFrame:
        """Read the source, failing on malformed text records. Types are inferred if ``schema`` is omitted."""
        if self.format == "table":
            return spark.read.options(**self.options).table(self.location)
        if self.format not in TEXT_FORMATS:
            return spark.read.options(**self.options).parquet(self.location)
        if self.format == "csv":
            reader = spark.read.format("csv").options(
                header=True, enforceSchema=False, inferSchema=True
            )
            reader = reader.options(escape='"', encoding=encoding)
        else:
            reader = spark.read.format("json").options(multiLine=self.format == "json")
            reader = reader.options(timestampNTZFormat=JSON_TIME_FORMAT)
        return (
            reader.options(mode="FAILFAST")
            .options(**self.options)
            .load(self.location, schema=schema)
        )


@dataclass(frozen=True)
class Dataset:
    """A table definition: its name and schema, plus the column aliases and encoding used in its text files."""

    name: str
    columns: Mapping[str, str]
    names_in_files: Mapping[str, str] = field(default_factory=dict)
    encoding: str = "UTF-8"

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        """Return the dataset's Parquet path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset from ``data_dir`` with the declared schema, skipping validation."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read(
        self, spark: SparkSession, source: Source | str, days: Column | None = None
    ) -> DataFrame:
        """Read the dataset from any source, failing on a schema mismatch.

        Text files are parsed once and staged as Parquet, because most jobs scan a few columns several times.
        ``days`` is a predicate on ``day`` used to prune the partitions of a ``daily`` source.
        """
        return self.reader(spark, source)(F.lit(True) if days is None else days)

    def reader(self, spark: SparkSession, source: Source | str) -> DaysReader:
        """Open a source once and return a reusable reader, for jobs that :meth:`read` several date ranges."""
        source = Source.of(source)
        if source.format in TEXT_FORMATS:
            fields = [
                f"`{self.names_in_files.get(name, name)}` {dtype}"
                for name, dtype in self.columns.items()
            ]
            df = stage(
                source.read(spark, ", ".join(fields), self.encoding).toDF(
                    *self.columns
                ),
                self.name,
            )
        else:
            df = source.read(spark)
        return lambda days: self.conform(
            df.filter(days) if source.format == "daily" else df
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate and select the declared columns, matching names case-insensitively."""
        actual = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
        errors = [
            (
                f"{name} is {actual[name][1]}, not {dtype}"
                if name in actual
                else f"{name} is missing"
            )
            for name, dtype in self.columns.items()
            if name not in actual or actual[name][1] != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        renames = {
            actual[name][0]: name for name in self.columns if actual[name][0] != name
        }
        return df.withColumnsRenamed(renames).select(*self.columns)


FEED_ACTIONS = Dataset(
    "feed_actions",
    {
        "user_id": "bigint",
        "post_id": "bigint",
        "action_name": "string",
        "event_time": "timestamp_ntz",
        "os": "string",
        "loaded_at": "timestamp_ntz",
    },
)

MESSAGE_ACTIONS = Dataset(
    "message_actions",
    {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "event_time": "timestamp_ntz",
        "os": "string",
        "loaded_at": "timestamp_ntz",
    },
)

RETAIL_LINES = Dataset(
    "retail_lines",
    {
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "bigint",
        "invoice_date": "string",
        "unit_price": "decimal(18,2)",
        "customer_id": "bigint",
        "country": "string",
    },
    # Header names in the point-of-sale CSV exports.
    names_in_files={
        "invoice_no": "InvoiceNo",
        "stock_code": "StockCode",
        "description": "Description",
        "quantity": "Quantity",
        "invoice_date": "InvoiceDate",
        "unit_price": "UnitPrice",
        "customer_id": "CustomerID",
        "country": "Country",
    },
    encoding="ISO-8859-1",
)

RETAIL_FILES = Dataset(
    "retail_files", {"file_id": "bigint", "file_name": "string", "file_body": "binary"}
)

MEASUREMENTS = Dataset(
    "measurements",
    {
        "numeric_value": "double",
        "measured_at": "timestamp_ntz",
        "string_value": "string",
        "user_id": "bigint",
    },
    # Keys used in uploaded and exported JSON records.
    names_in_files={
        "numeric_value": "numeric",
        "measured_at": "date",
        "string_value": "string",
    },
)

MEASUREMENT_FILES = Dataset(
    "measurement_files",
    {"file_id": "bigint", "file_name": "string", "file_body": "string"},
)

DELIVERIES = Dataset(
    "deliveries",
    {
        "order_id": "bigint",
        "delivery_time": "double",
        "district": "string",
        "experiment_group": "string",
    },
)

CARS = Dataset(
    "cars",
    {
        "car_id": "bigint",
        "symboling": "double",
        "carname": "string",
        "fueltype": "string",
        "aspiration": "string",
        "doornumber": "string",
        "carbody": "string",
        "drivewheel": "string",
        "enginelocation": "string",
        "wheelbase": "double",
        "carlength": "double",
        "carwidth": "double",
        "carheight": "double",
        "curbweight": "double",
        "enginetype": "string",
        "cylindernumber": "string",
        "enginesize": "double",
        "fuelsystem": "string",
        "boreratio": "double",
        "stroke": "double",
        "compressionratio": "double",
        "horsepower": "double",
        "peakrpm": "double",
        "citympg": "double",
        "highwaympg": "double",
        "price": "double",
    },
)
