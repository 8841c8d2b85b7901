"""Structured Streaming jobs over a feed of run files: a run table merged by run_id, per-agent
usage, and activity per agent and day.

Each job keeps a lasting folder that holds its table and its progress. A call reads the files that
have arrived since the last one, updates the table and returns it, so a job may stop after any file
and be called again. No watermark drops anything: late and repeated rows are accepted.

Every micro-batch writes its output under its own batch id with overwrite, so a batch replayed
after a failure replaces its earlier attempt instead of adding to it. Readers merge the batches,
which makes each write proportional to its batch rather than to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.operators.cohort import agent_rows, usage_flag
from retainly.operators.typed import text_decimal
from retainly.sources import io

BATCH = "_batch_id"
USAGE = ("agent_id", "first_run_at", "last_run_at", "run_count")


def runs_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Run files landing in a folder, read as a stream in arrival (file) order.

    pattern selects the files of the feed within the folder.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        io.write_parquet(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), f"{path}/{BATCH}={batch_id}", mode="overwrite")

    return write


def start_runs_upsert(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Merge each micro-batch into the target by run_id: a new id is inserted, a known one
    replaced by the incoming row. Repeats inside a batch are exact copies; one is kept."""
    query = stream.writeStream.foreachBatch(
        lambda batch, batch_id: _write_batch(target)(batch.dropDuplicates(["run_id"]), batch_id)
    ).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def latest_by_key(spark: SparkSession, target: str, key: str, columns: list[str]) -> DataFrame:
    """The merged table: per key, the row written by the latest micro-batch."""
    written = spark.read.parquet(target)
    w = Window.partitionBy(key).orderBy(F.col(BATCH).desc())
    return written.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).select(*columns)


def start_agent_usage(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Per-agent first run, last run and distinct run count, updated from the runs stream.

    Run ids are deduplicated across batches by Spark's state store (no watermark, so late
    repeats are still recognised); the aggregate per agent is kept in state and each batch
    writes only the agents it changed.
    """
    unique = stream.where(F.col("agent_id").isNotNull()).dropDuplicates(["run_id"])
    per_agent = unique.groupBy("agent_id").agg(
        F.min("run_started_at").alias("first_run_at"),
        F.max("run_started_at").alias("last_run_at"),
        F.count(F.lit(1)).alias("run_count"),
    )
    query = (
        per_agent.writeStream.outputMode("update")
        .foreachBatch(_write_batch(target))
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def merged_runs(spark: SparkSession, feed: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """One row per run_id of all files that have arrived in the feed; the last one wins."""
    schema = spark.read.parquet(feed).schema
    start_runs_upsert(runs_stream(spark, feed, schema, files_per_batch=files_per_batch), f"{state}/table", f"{state}/progress").awaitTermination()
    return latest_by_key(spark, f"{state}/table", "run_id", schema.fieldNames())


def agent_usage(spark: SparkSession, feed: str, state: str, agents: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """usage_flags of the agents over all files that have arrived in the feed."""
    stream = runs_stream(spark, feed, spark.read.parquet(feed).schema, files_per_batch=files_per_batch)
    start_agent_usage(stream, f"{state}/table", f"{state}/progress").awaitTermination()
    return usage_flags(agents, latest_by_key(spark, f"{state}/table", "agent_id", list(USAGE)))


_SEEN = f"run_id string, {BATCH} bigint, activity_date date"


def _add_activity(state: str):
    """Writes what a batch adds to each agent's day, and the run ids it was the first to bring.

    Copies of a run share its start, so only run ids of the batch's own days can be known already.
    They are kept in a folder per day, and no other folder is read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs = batch.select("run_id", "agent_id", F.col("run_started_at").cast("date").alias("activity_date"), text_decimal("customer_billed_cost").alias("cost"))
        runs = runs.where("agent_id IS NOT NULL AND activity_date IS NOT NULL").dropDuplicates(["run_id"])
        if batch_id:
            days = [row.activity_date for row in runs.select("activity_date").distinct().collect()]
            seen = spark.read.schema(_SEEN).parquet(f"{state}/runs").where((F.col(BATCH) < batch_id) & F.col("activity_date").isin(days))
            runs = runs.join(seen, ["activity_date", "run_id"], "left_anti")
        runs = runs.persist()
        try:
            io.write_parquet(runs.select("run_id", "activity_date").repartition("activity_date"), f"{state}/runs/{BATCH}={batch_id}", mode="overwrite", by="activity_date")
            added = runs.groupBy("agent_id", "activity_date").agg(F.count("run_id").alias("runs"), F.sum("cost").alias("billed_cost"))
            io.write_parquet(added, f"{state}/table/{BATCH}={batch_id}", mode="overwrite")
        finally:
            runs.unpersist()

    return write


def daily_activity(spark: SparkSession, feed: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """(agent_id, activity_date, runs, billed_cost) over all files that have arrived in the feed.

    Counts different runs with an agent and a start, copies in later files included once, and sums
    their billed cost, NULL where none has a value. A late run changes its own day, however old.
    """
    stream = runs_stream(spark, feed, spark.read.parquet(feed).schema, files_per_batch=files_per_batch)
    query = stream.writeStream.foreachBatch(_add_activity(state)).option("checkpointLocation", f"{state}/progress").trigger(availableNow=True)
    query.start().awaitTermination()
    added = spark.read.schema("agent_id string, activity_date date, runs bigint, billed_cost decimal(38,10)").parquet(f"{state}/table")
    return added.groupBy("agent_id", "activity_date").agg(F.sum("runs").alias("runs"), F.sum("billed_cost").cast("decimal(38,10)").alias("billed_cost"))


def usage_flags(agents: DataFrame, usage: DataFrame, days: int = 7) -> DataFrame:
    """Join the static agents with the streamed usage state; agents without runs get 0."""
    base = agent_rows(agents, "agent_created_at")
    joined = base.join(usage, "agent_id", "left")
    return joined.select(
        "agent_id",
        "first_run_at",
        "last_run_at",
        F.coalesce(F.col("run_count"), F.lit(0)).cast("bigint").alias("run_count"),
        usage_flag("agent_created_at", "last_run_at", days).alias("has_usage_after_7d"),
    )
