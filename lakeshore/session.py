"""Session settings, table loading and shared work folders.

Every job in the library runs on a caller-supplied ``SparkSession``.  Jobs
that store tables or stream state need a folder every executor can reach;
that folder is the cluster's ``spark.checkpoint.dir``.  Each run takes a
fresh sub-folder there, so two runs never share files.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCRATCH = "lakeshore.scratch"  # property that marks the databases of single runs

# SQL settings a job relies on.  All are runtime settings, so they can be
# applied to a session that is already running.
RUNTIME_SETTINGS = {
    # Day, month and hour boundaries are UTC everywhere.
    "spark.sql.session.timeZone": "UTC",
    # A repeated key does not make JSON invalid; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let adaptive execution coalesce small shuffle partitions, split skewed
    # join partitions and switch to broadcast joins once real sizes are known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream state (windows, de-duplication keys) in RocksDB: state larger
    # than memory stays off the JVM heap, and checkpoints ship only the
    # changes of each micro-batch.  A restarted query keeps the provider
    # recorded in its checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local folder would break
    as soon as a task runs on another host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables or stream "
            "state need a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{shared_root(spark)}/lakeshore/{safe}-{uuid.uuid4().hex[:12]}"


def _files_of(spark: SparkSession, path: str):
    """A path and its file system, in any store that Spark reaches."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


@contextmanager
def staged(rows: DataFrame, label: str):
    """Rows written to a run folder of their own and read back; the folder goes when the block ends."""
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        target, files = _files_of(spark, folder)
        files.delete(target, True)


def run_database(spark: SparkSession, label: str) -> str:
    """Create a fresh database whose managed tables live in a run folder.

    Returns the database name.  Tables created in it are ordinary managed
    Parquet tables, so dropping a partition also removes its files.
    """
    folder = run_folder(spark, label)
    name = "ls_" + folder.rsplit("/", 1)[-1].replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{folder}' WITH DBPROPERTIES ('{SCRATCH}' = 'true')")
    return name


def is_scratch(spark: SparkSession, database: str) -> bool:
    """Whether a database was made by ``run_database`` for one run."""
    described = spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").where("info_name = 'Properties'").first()
    return described is not None and f"({SCRATCH},true)" in described["info_value"]


def utc(value):
    """A date-time without a zone as UTC, whatever zone the driver runs in; other values unchanged."""
    return value.replace(tzinfo=dt.timezone.utc) if isinstance(value, dt.datetime) and value.tzinfo is None else value


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a folder."""
    target, files = _files_of(spark, path)
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def parallelism(spark: SparkSession) -> int:
    """Task slots of the cluster, or the shuffle setting when the session has no context."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def setting(spark: SparkSession, key: str, value: object):
    """Run a block with one SQL setting changed (unchanged when ``value`` is None)."""
    before = spark.conf.get(key, None)
    if value is not None:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffle_partitions(spark: SparkSession, n: int | None):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n`` (unchanged when None).

    A streaming query copies the session settings when it starts and keeps
    the partition count of its state in its checkpoint, so setting it only
    around ``start()`` fixes the query's state partitions without changing
    the session for anything else.
    """
    return setting(spark, "spark.sql.shuffle.partitions", n)
