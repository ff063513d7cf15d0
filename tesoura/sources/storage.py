"""Where jobs keep their own files, and file-system checks through Hadoop.

Scratch and warehouse folders live under the session's ``spark.checkpoint.dir``,
which on a cluster names a shared file system.  Only when a session has none
(a local run) is a local temporary folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# How Parquet files are written: small on disk, in row groups that take little memory and can be read by several tasks.
COMPACT = {"compression": "zstd", "parquet.block.size": str(32 * 1024 * 1024)}

# How much of compact tables a task reads: many even tasks keep all cores busy up to the end.
SMALL_READS = {"spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024, "spark.sql.files.openCostInBytes": 512 * 1024}


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Run a step with other values of the session's settings."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only where unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="tesoura-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, keep_partitions: bool = False) -> DataFrame:
    """Store the rows of ``df`` below the shared checkpoint folder and read them from there.

    They are stored as compressed Parquet, a fraction of what Spark's own
    checkpoint writes.  With ``keep_partitions`` it is that checkpoint, whose
    rows also keep their partitions and their order there.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "rows")
    if keep_partitions:
        return df.checkpoint(eager=True)
    df.write.options(**COMPACT).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, keep_partitions: bool = False) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same job."""
    obs = Observation("materialized_rows")
    done = materialize(df.observe(obs, F.count(F.lit(1)).alias("rows")), keep_partitions)
    return done, int(obs.get.get("rows", 0))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored below ``path`` (0 when absent); a file-system call, no Spark job."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """First line of a small marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line if line is not None else ""
    finally:
        stream.close()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` after Spark's own checkpoint, for steps that repeat until nothing changes."""
    return materialize(df, keep_partitions=True)


def checkpointed_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` after Spark's own checkpoint, and its number of rows."""
    return materialize_counted(df, keep_partitions=True)
