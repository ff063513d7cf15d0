"""Storage of the warehouse: three layers of Parquet tables under one root.

* ``raw/sales``            append-only, one row per fingerprint, partitioned by service month
* ``raw/quarantine``       rows set aside by any load, with table, row id and rule, partitioned by table
* ``dw/dim_*``             small dimensions, written as whole new versions
* ``dw/fact_sales``        append-only, frozen facts, partitioned by service month
* ``dw/fact_expenses``     append-only expense payments

A dimension version is a folder ``v000001``, ``v000002``, ...; readers take the
newest version that has Spark's ``_SUCCESS`` marker, so a half-written version
is never seen and a failed write leaves the previous version in force.
Appends are made idempotent by anti-joining on the table key, so rerunning an
interrupted load completes it without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tesoura.sources import schemas
from tesoura.sources.storage import COMPACT, list_children, materialize, path_exists, settings, size_bytes

TABLES = {
    "raw_sales": ("raw/sales", schemas.RAW_SALES, False),
    "quarantine": ("raw/quarantine", schemas.QUARANTINE, False),
    "dim_professionals": ("dw/dim_professionals", schemas.DIM_PROFESSIONALS, True),
    "dim_services": ("dw/dim_services", schemas.DIM_SERVICES, True),
    "dim_commission_exceptions": ("dw/dim_commission_exceptions", schemas.DIM_COMMISSION_EXCEPTIONS, True),
    "fact_expenses": ("dw/fact_expenses", schemas.FACT_EXPENSES, False),
    "fact_sales": ("dw/fact_sales", schemas.FACT_SALES, False),
}

SUCCESS = "_SUCCESS"

# Partition column of each append-only table that has one.
PARTITIONS = {"raw_sales": "service_month", "fact_sales": "service_month", "quarantine": "table_name"}


# Most partition values for which a task keeps a file open; with more of them it sorts its rows.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": 100}


class WarehouseStore:
    """Reads and writes the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------------ paths

    def path(self, table: str) -> str:
        """Folder of ``table`` under the warehouse root."""
        return f"{self.root}/{TABLES[table][0]}"

    def schema(self, table: str) -> str:
        """DDL schema of ``table``."""
        return TABLES[table][1]

    def id_marker(self, table: str) -> str:
        """File recording the id range reserved so far (Spark readers skip '_' names)."""
        return f"{self.path(table)}/_id_high_water"

    def columns(self, table: str) -> list[str]:
        """Column names of ``table`` in schema order."""
        return self.empty(table).columns

    def versioned(self, table: str) -> bool:
        """Whether ``table`` is written as whole versions."""
        return TABLES[table][2]

    def versions(self, table: str) -> list[str]:
        """Complete versions of a dimension, oldest first."""
        base = self.path(table)
        done = [
            v
            for v in list_children(self.spark, base)
            if v[:1] == "v" and v[1:].isdigit() and path_exists(self.spark, f"{base}/{v}/{SUCCESS}")
        ]
        return sorted(done, key=lambda v: int(v[1:]))

    def next_version(self, table: str) -> str:
        """Name of the next version folder (after every existing one, complete or not)."""
        existing = [v for v in list_children(self.spark, self.path(table)) if v[:1] == "v" and v[1:].isdigit()]
        return f"v{max((int(v[1:]) for v in existing), default=0) + 1:06d}"

    def current_path(self, table: str) -> str | None:
        """Folder to read ``table`` from: its newest complete version, or the table folder; None before any write."""
        if self.versioned(table):
            done = self.versions(table)
            return f"{self.path(table)}/{done[-1]}" if done else None
        # Append-only tables: committed files are visible as soon as they exist;
        # an interrupted append is completed by the next run's anti-join.
        p = self.path(table)
        return p if path_exists(self.spark, p) else None

    # ---------------------------------------------------------------- reading

    def empty(self, table: str) -> DataFrame:
        """An empty frame with the schema of ``table``."""
        return self.spark.createDataFrame([], self.schema(table))

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """The table's current content (an empty typed frame when it was never written), or an earlier version of a dimension."""
        p = f"{self.path(table)}/{version}" if version else self.current_path(table)
        if p is None:
            return self.empty(table)
        cols = self.columns(table)
        return self.spark.read.schema(self.schema(table)).parquet(p).select(*cols)

    def files(self, table: str) -> DataFrame:
        """The files that hold the rows of an append-only table now, by which ``with_age`` tells later rows."""
        self.ensure(table)
        return materialize(self.read(table).select(F.col("_metadata.file_path").alias("_file")).distinct())

    def with_age(self, table: str, files: DataFrame) -> DataFrame:
        """The rows of an append-only table with ``old``: whether they were there when ``files`` were listed.

        Appended rows lie in files of their own, so no keys are compared and no rows are moved.
        """
        rows = self.read(table).withColumn("_file", F.col("_metadata.file_path"))
        aged = rows.join(F.broadcast(files.withColumn("old", F.lit(True))), "_file", "left")
        return aged.withColumn("old", F.col("old").isNotNull()).drop("_file")

    # ---------------------------------------------------------------- writing

    def size_bytes(self, table: str) -> int:
        """Bytes stored for the current content of ``table``."""
        p = self.current_path(table)
        return size_bytes(self.spark, p) if p else 0

    def write_version(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of a dimension; it is in force once complete."""
        target = f"{self.path(table)}/{self.next_version(table)}"
        cols = self.columns(table)
        df.select(*cols).write.mode("errorifexists").options(**COMPACT).parquet(target)
        return target

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str, arranged: bool = False) -> int:
        """Replace the partitions that ``df`` has rows for, which must not be read from them; others stay.

        New files are complete before any old one goes.
        """
        return self.append(table, df, partition_by, arranged, "overwrite")

    def append(self, table: str, df: DataFrame, partition_by: str | None = None, arranged: bool = False, mode: str = "append") -> int:
        """Append rows and return how many were written (counted during the write).

        ``arranged`` rows are not moved: each task writes one file per partition value it has.
        """
        cols = self.columns(table)
        obs = Observation(f"append_{table}")
        rows = df.select(*cols)
        if partition_by and not arranged:
            # Few files per partition value, however many tasks the rows come from; large values are split.
            rows = rows.hint("rebalance", partition_by)
        observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode(mode).options(**COMPACT).option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with settings(df.sparkSession, OPEN_FILES):
            writer.parquet(self.path(table))
        return int(obs.get.get("rows", 0))

    def ensure(self, table: str) -> None:
        """Create an empty table (or first empty version) when absent."""
        if self.current_path(table) is not None:
            return
        if self.versioned(table):
            self.write_version(table, self.empty(table))
        else:
            part = PARTITIONS.get(table)
            w = self.empty(table).write.mode("append")
            if part:
                w = w.partitionBy(part)
            w.parquet(self.path(table))
