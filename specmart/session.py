"""Spark session settings and the shared working folder of stateful jobs."""

from __future__ import annotations

import atexit
import contextlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every specmart job relies on: UTC timestamps, adaptive execution
# (coalesced partitions, split skewed joins) and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "specmart",
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so one partition fits an executor core's memory (roughly input
    bytes / 128 MB); adaptive execution coalesces what is too small.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage.  Only a local session without that setting gets a fresh folder
    of its own; a cluster session without it is an error, since a folder on
    one machine would not survive the loss of that machine.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running stateful specmart jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="specmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, in whatever store Spark reads it from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def raise_unless_missing(error: AnalysisException) -> None:
    """Pass over a path that does not exist yet; any other failure is real."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a stateful job under the root."""
    root = checkpoint_root(spark)
    path = f"{root}/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


# Folders that `materialize` wrote in this process and that still exist.
_written: dict[str, Callable[[], None]] = {}


def _remover(spark: SparkSession, path: str) -> Callable[[], None]:
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def remove() -> None:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)

    return remove


@atexit.register
def _remove_written() -> None:
    # Results are lazy, so a stage without a scope may be read until the process ends.
    for remove in _written.values():
        with contextlib.suppress(Exception):  # the JVM may be gone by then
            remove()


@contextlib.contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove the stages that are written inside this scope when it ends.

    Yields a function that writes the scope's result, which stays.
    """
    before, kept = set(_written), set()

    def keep(df: DataFrame) -> DataFrame:
        known = set(_written)
        result = materialize(df, "result")
        kept.update(set(_written) - known)
        return result

    yield keep
    for path in set(_written) - before - kept:
        _written.pop(path)()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a table that several jobs read as Parquet and return it reread.

    The files lie under ``spark.checkpoint.dir`` (shared storage on a
    cluster): a lost executor does not send the work back to the source, each
    later job reads only the columns it needs, and the planner knows the
    table's real size.  The folder is removed with its `temporary_stages` scope,
    or else when the process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    _written[path] = _remover(spark, path)
    return spark.read.schema(df.schema).parquet(path)
