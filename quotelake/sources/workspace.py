"""Where jobs keep the tables and checkpoints they create.

Jobs that write work under the shared folder the cluster names in
``spark.checkpoint.dir``: on a cluster this is a distributed file system every
executor reaches, so written tables and checkpoints survive lost executors.
On a cluster a session without a checkpoint folder is an error; only a
``local[...]`` session, which has no cluster to share with, gets a scratch folder.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

#: Subfolder of the shared folder holding the databases jobs create.
RUNS_FOLDER = "quotelake-runs"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a scratch folder will do.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{RUNS_FOLDER}/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def run_database(spark: SparkSession, label: str) -> str:
    """Create a database stored in a fresh run folder and return its name.

    Managed tables created in it keep their files in that folder, so dropping
    one of their partitions removes files this run wrote and nothing else.
    """
    name = f"ql_{label}_{uuid.uuid4().hex[:10]}"
    location = new_run_folder(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` and ``Path`` of ``path`` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a write, restoring the previous values."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@contextlib.contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows while they are used, in as many parts as their size asks for.

    A persisted frame has otherwise one part for each of the session's shuffle
    partitions, and every later step starts so many tasks, however few rows there are.
    """
    with session_conf(rows.sparkSession, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}):
        cached = rows.persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def parquet_write_settings() -> dict[str, str]:
    """Settings of every Parquet write: microsecond timestamps with min/max statistics."""
    return {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder; returns that folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return spark.sparkContext.getCheckpointDir()
