"""Readers for the three input tables: the raw ledger, its correction batches
and the price list.

Each reader declares its schema and checks the stored schema against it before
reading, so a file whose columns or types differ fails instead of being read
with silently NULL columns.  Schema inference is never used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_TABLE = "sub_txn"
FIXES_TABLE = "ledger_fixes"
CATALOG_TABLE = "plan_catalog"

PRICE = T.DecimalType(10, 2)

#: The nine business columns of a ledger row, after the event number.
LEDGER_VALUE_FIELDS = [
    T.StructField("cust_id", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("subscription_type", T.StringType()),
    T.StructField("subscription_price", PRICE),
    T.StructField("customer_gender", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("customer_country", T.StringType()),
    T.StructField("referral_type", T.StringType()),
]

#: The raw ledger as delivered: the date stays text, nothing is cleaned.
RAW_SCHEMA = T.StructType(
    [T.StructField("event_seq", T.LongType())]
    + LEDGER_VALUE_FIELDS
    + [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

#: Correction batches: one row per correction of one event.
FIXES_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("event_seq", T.LongType()),
        T.StructField("op", T.StringType()),
    ]
    + LEDGER_VALUE_FIELDS
    + [T.StructField("fixed_at", T.TimestampType())]
)

#: The price list: one row per country, tier and price period.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("subscription_type", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("list_price", PRICE),
    ]
)

#: Columns of the standardized and the clean ledger.
STD_COLUMNS = [
    "event_seq",
    "cust_id",
    "transaction_type",
    "transaction_date",
    "subscription_type",
    "subscription_price",
    "customer_gender",
    "age_group",
    "customer_country",
    "referral_type",
]
CLEAN_COLUMNS = STD_COLUMNS + ["lifecycle_num"]


class SchemaMismatchError(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatchError` unless names and types match in order."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatchError(
            f"{what}: stored columns {_shape(found)} do not match declared {_shape(declared)}"
        )


def file_examples(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """One of the Parquet ``files`` for each different set of columns among them.

    Tasks read the footers, so the time stays short for any number of files.  A file in a store
    that only Spark can open stands for itself.
    """

    def shapes(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                try:
                    store, name = FileSystem.from_uri(path)
                    with store.open_input_file(name) as file:
                        found.append(str(pq.read_schema(file).remove_metadata()))
                except (pa.ArrowException, OSError):
                    found.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.string())], ["path", "shape"])

    tasks = min(len(files), spark.sparkContext.defaultParallelism)
    paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks)
    found = paths.mapInArrow(shapes, "path string, shape string").groupBy("shape").agg(F.min("path").alias("path"))
    return [row.path for row in found.collect()]


def check_files(spark: SparkSession, files: Sequence[str], declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatchError` unless every file has exactly the declared columns."""
    for path in file_examples(spark, files) if len(files) > 1 else files:
        check_schema(spark.read.parquet(path).schema, declared, f"{what} file {path}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet with a declared schema after checking the schema of every file.

    The check reads only file footers; the scan itself uses the declared
    schema, so column pruning and filter pushdown work as usual.
    """
    table = spark.read.schema(schema).parquet(path)
    check_files(spark, table.inputFiles(), schema, what)
    return table


def load_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The raw ledger exactly as stored: twelve typed columns, date kept as text,
    NULLs, repeated rows and bad dates all kept."""
    return read_declared(spark, path, RAW_SCHEMA, "ledger")


def load_fixes(spark: SparkSession, path: str) -> DataFrame:
    """Correction batches for the ledger."""
    return read_declared(spark, path, FIXES_SCHEMA, "ledger fixes")


def load_plan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The price list."""
    return read_declared(spark, path, CATALOG_SCHEMA, "plan catalog")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_transactions(spark, table_path(data_dir, LEDGER_TABLE))


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_fixes(spark, table_path(data_dir, FIXES_TABLE))


def read_plan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_plan_catalog(spark, table_path(data_dir, CATALOG_TABLE))
