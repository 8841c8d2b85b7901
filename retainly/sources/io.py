"""CSV and Parquet sources and sinks for the exports and for results handed between stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainly.session import scratch_dir
from retainly.sources.csv_records import split_csv_scan

# Timestamps are written and read with microseconds so that a CSV round trip is exact.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The CSV dialect of the exports: a double quote both quotes and escapes, cells may span lines,
# and spaces around a cell are part of its value.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "maxCharsPerColumn": str(2 * 1024 * 1024),
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    view: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Strict read of a headed CSV export: a malformed row fails the job instead of being skipped.

    With a schema nothing is inferred. The missing marker stays text: no nullValue is set.
    multiline=True lets quoted cells hold line breaks but makes each file one split; pass
    False for exports known to be single-line so large files split across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("multiLine", str(multiline).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def write_csv(df: DataFrame, path: str, by: str | list[str] | None = None, mode: str = "errorifexists") -> None:
    """Headed CSV in the export dialect, optionally one folder per value of `by`."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if by:
        writer = writer.partitionBy(*([by] if isinstance(by, str) else by))
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, compression: str = "zstd", mode: str = "errorifexists", by=None) -> None:
    writer = df.write.mode(mode).option("compression", compression)
    if by:
        writer = writer.partitionBy(*([by] if isinstance(by, str) else by))
    writer.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """df as a Parquet table in the shared checkpoint folder: computed once, and read back.

    That cuts the lineage, so after the loss of an executor only this table is read again.
    """
    path = scratch_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_bytes(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Total size of the files under a folder matching glob, as a one-row (bytes) frame.

    The binaryFile source only reads file contents when asked for them; here only the
    length column is used, so this is a listing, not a read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema=None, name: str | None = None) -> DataFrame:
    """Rewrite a CSV export as zstd Parquet; one row with the row count and both sizes.

    The CSV is read strictly with all columns, so a bad value anywhere fails the conversion. With a
    schema, a large file is read by many tasks; to infer one, each file is read whole by one.
    """
    df = csv_scan(spark, src) if schema is None else split_csv_scan(spark, src, schema, CSV_OPTIONS)
    write_parquet(df, dst)
    copy = spark.read.parquet(dst)
    rows = copy.agg(F.count(F.lit(1)).alias("row_count"))
    csv_bytes = stored_bytes(spark, src, "*.csv").scalar()
    parquet_bytes = stored_bytes(spark, dst, "*.parquet").scalar()
    return rows.select(
        F.lit(name or src).alias("table_name"),
        "row_count",
        csv_bytes.alias("csv_bytes"),
        parquet_bytes.alias("parquet_bytes"),
        F.try_divide(csv_bytes.cast("double"), parquet_bytes.cast("double")).alias("ratio"),
    )


def write_json_record(spark: SparkSession, record: DataFrame, path: str) -> None:
    """A small one-row result (such as cohort metadata) as a JSON file for later stages."""
    record.coalesce(1).write.mode("errorifexists").json(path)
