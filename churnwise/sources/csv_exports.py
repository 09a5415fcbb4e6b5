"""CSV export files of the ledger: strict reading, and loading them into the staging table.

A file has a header line with exactly the declared column names, in order.  Values may be quoted
with ``"``, a quote inside them is doubled, and line breaks, blanks and backslashes inside quotes
are kept.  An empty field is NULL.  Numbers and times must have their plain written form: nothing
is rounded, trimmed or read as NULL because it does not fit.  Times without a zone are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources.ledger import RAW_SCHEMA, SchemaMismatchError
from churnwise.sources.tables import new_run_folder

STAGING_TABLE = "staging.subscriptions"

#: Bytes from which a file is worth checking for whether several tasks can share it.
LARGE_FILE = 128 * 1024 * 1024

#: Written forms of the types other than text.
_FORMS = {
    "bigint": r"-?[0-9]{1,19}",
    "decimal(10,2)": r"-?[0-9]{1,8}(\.[0-9]{1,2})?",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?",
}


def _typed(field: T.StructField) -> Column:
    """The field's text as its declared type; the job fails on a value that does not fit."""
    kind, text = field.dataType.simpleString(), F.nullif(F.col(field.name), F.lit(""))
    if kind == "string":
        return text.alias(field.name)
    zoned = text
    if kind == "timestamp":
        zoned = F.when(text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    value = F.when(text.rlike(rf"\A{_FORMS[kind]}\z"), zoned.try_cast(kind))
    message = F.concat(F.lit(f"{field.name} holds no {kind}: "), text, F.lit(" in "), F.col("_file"))
    return F.when(text.isNotNull(), F.coalesce(value, F.raise_error(message).cast(kind))).alias(field.name)


def _one_record_a_line(spark: SparkSession, folder: str) -> bool:
    """Whether every line of the files is one whole record, so that they can be cut at any line.

    Quotes must be paired within the line and stand at the ends of a value only.  Lines that end
    in a carriage return, or hold one, do not count as whole.
    """
    line = F.col("value")
    paired = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 0
    bare = F.regexp_replace(line, '"[^"]*"', '"')  # a quoted value is now quotes only
    whole = paired & ~bare.rlike('[^",]"|"[^",]') & line.contains(",") & ~line.contains("\r")
    return spark.read.text(folder, lineSep="\n").where(~whole).isEmpty()


def read_csv_exports(
    spark: SparkSession, folder: str, schema: T.StructType = RAW_SCHEMA, large_file: int = LARGE_FILE
) -> DataFrame:
    """All records of the CSV files in ``folder``, typed by ``schema``.

    Reading fails on a file whose header lacks, adds, renames or moves a column, and on a record
    or value that does not fit.  Values may hold line breaks, so one task reads one whole file.
    If a file has more than ``large_file`` bytes, all lines are looked at first, and when none
    breaks a record, several tasks share each large file.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    n_files, largest = files.agg(F.count("*"), F.max("length")).first()
    if n_files < len(files.inputFiles()):  # Spark reads no files without content
        raise SchemaMismatchError(f"{folder} holds an empty file, which has no header")
    whole_files = (largest or 0) <= large_file or not _one_record_a_line(spark, folder)
    text = T.StructType([T.StructField(name, T.StringType()) for name in schema.fieldNames()])
    records = (
        spark.read.schema(text)
        .options(header=True, enforceSchema=False, mode="FAILFAST", multiLine=whole_files, quote='"', escape='"', encoding="UTF-8")
        .csv(folder)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    return records.select(*[_typed(field) for field in schema.fields])


def stage_csv_exports(spark: SparkSession, folder: str, table: str = STAGING_TABLE) -> DataFrame:
    """Load the CSV files of ``folder`` into ``table``, replacing what it held.

    The files are written to a new folder first, and the table is pointed at it only when all of
    them are in, so a failed load leaves the table as it was.  Folders of earlier loads are left
    for queries that still read them.
    """
    path = new_run_folder(spark, table)
    read_csv_exports(spark, folder).write.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rpartition('.')[0] or 'default'}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=RAW_SCHEMA)
    return spark.table(table)
