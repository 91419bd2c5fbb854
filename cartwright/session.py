"""Session helpers: a configured local session and the shared work folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "cartwright") -> SparkSession:
    """A local session for tests and timing runs: AQE on, UI off, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # The typing projection is wide; let the JIT compile its generated
        # methods even when they pass the JVM's 8000-byte default limit.
        .config("spark.driver.extraJavaOptions", "-XX:-DontCompileHugeMethods")
        .config("spark.executor.extraJavaOptions", "-XX:-DontCompileHugeMethods")
        .getOrCreate()
    )


@contextmanager
def split_wide_code(spark: SparkSession) -> Iterator[None]:
    """Run wide projections as several small methods instead of one.

    The JVM interprets a method of more than 8000 bytes for ever, unless the cluster
    sets ``-XX:-DontCompileHugeMethods``. Typing lines in one such method takes
    several times as long. The setting counts for what is executed under it.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    previous = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written work tables.

    Taken from the session (``spark.checkpoint.dir`` or a directory set with
    ``setCheckpointDir``). A local session without one gets a fresh folder;
    a cluster session without one is an error, since a machine-local folder
    would not be seen by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running load jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
