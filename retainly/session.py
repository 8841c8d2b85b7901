"""Spark session settings that the operators rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job needs: adaptive execution for skewed agents and coalesced shuffles,
# UTC so that timestamp arithmetic never shifts by a zone.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "retainly") -> SparkSession:
    """Local session for tests and small runs; a cluster passes its own settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in spark.checkpoint.dir.

    A local session that names none gets a fresh folder, so that checkpoint() can cut lineage.
    On a cluster the executors could not see such a folder, so there the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local-cluster") or not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="retainly-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


#: Scratch folders named since each open scratch_scope began, the innermost scope last.
_scopes: list[list[str]] = []


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder for tables a job writes between stages.

    Only a name is made: the folder appears when Spark writes to it, on whatever store it is.
    """
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    if _scopes:
        _scopes[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that jobs wrote between their stages within this block when it ends.

    A job's result may read these tables, so write or collect it inside the block. Without a
    scope the tables stay, and only names made by scratch_dir in the block are ever deleted.
    """
    _scopes.append([])
    try:
        yield
    finally:
        for path in _scopes.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
