"""The warehouse load: curated tables, service catalog, raw sales, professional seeding, facts.

Each step is a Spark job that reads the inputs and the current warehouse
tables, computes only what is new, and appends or writes a new dimension
version.  Steps are safe to rerun: a rerun on the same inputs appends nothing,
and a rerun after an interruption completes the load without duplicates.

Two error policies:

* ``strict``      a catalog with any unreadable line is skipped (the run goes on
                  with the old catalog); any unreadable sales line fails the run
                  before anything of sales or facts is written.
* ``quarantine``  unreadable lines, invalid curated rows and facts with text too
                  long for the fact table are set aside in ``raw/quarantine``
                  with their table, row id and rule, and the rest is loaded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tesoura.functions.temporal import month_start
from tesoura.operators import dimensions as dims
from tesoura.operators.expenses import screen_expenses
from tesoura.operators.facts import build_fact_sales, fact_bounds_violation
from tesoura.operators.history import build_past_facts, exception_history, service_history
from tesoura.operators.joins import MAX_BROADCAST_ROWS, anti_join, input_order, mark_ids, marked_rows
from tesoura.operators.sales_typing import RAW_COLUMNS, type_sales
from tesoura.operators.staging import stage_sales
from tesoura.sources.csv_files import read_catalog_csv, read_sales_csv, with_line_ids
from tesoura.sources.storage import SMALL_READS, materialize, materialize_counted, path_exists, read_marker, settings, write_marker
from tesoura.sources.warehouse_store import TABLES, WarehouseStore

STRICT = "strict"
QUARANTINE = "quarantine"

# Report code stamped on every raw sales row.
SOURCE_REPORT = "304"

# Largest stored dimension (bytes on storage) broadcast to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Most lines of a month that are brought together in one task, and so in one file.
MONTH_SHARE = 500_000

# Most lines of a load that are brought together by month at all; those of a larger one stay where they are.
MAX_MOVED_LINES = 1_000_000


class SalesRejected(RuntimeError):
    """A strict load met a sales line whose date, quantity or amount cannot be read."""


class FactBoundsExceeded(RuntimeError):
    """A strict load met a fact value too long for the fact table."""


@dataclass
class SourceSummary:
    source: str
    files_found: int = 0
    rows_read: int = 0
    rows_appended: int = 0
    rows_set_aside: int = 0
    skipped: bool = False


def first_line_per_hash(lines: DataFrame) -> DataFrame:
    """Keep, for each fingerprint, the first line.

    The rank filter lets Spark cut each group down before the shuffle, so a
    fingerprint repeated many times costs one row per map task.
    """
    w = Window.partitionBy("unique_hash").orderBy(input_order(lines))
    return lines.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def first_new_lines(lines: DataFrame, stored: DataFrame | None, months: dict) -> DataFrame:
    """The first line of each fingerprint that is not among the ``stored`` ones, month by month.

    Equal fingerprints have equal dates, so one shuffle by month finds the
    repeats and also brings rows together as the table keeps them.  ``months``
    tells the lines per month; a large month is dealt out by fingerprint.
    """
    large = [F.lit(x) for m, n in months.items() if n > MONTH_SHARE for x in (m, -(-n // MONTH_SHARE))]
    shares = F.coalesce(F.create_map(*large)[F.col("service_month")], F.lit(1)) if large else F.lit(1)
    rows = lines.withColumn("_new", F.lit(1))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_new", F.lit(0)), allowMissingColumns=True)
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64("unique_hash"), shares)).repartition("service_month", "_share")
    w = Window.partitionBy("service_month", "_share", "unique_hash").orderBy("_new", input_order(lines))
    return dealt.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1 and _new = 1").drop("_rank", "_new", "_share")


def fingerprint_bytes() -> Column:
    """The fingerprint as bytes, half as long as its text; other keys as they are."""
    return F.coalesce(F.unhex("unique_hash"), F.col("unique_hash").cast("binary")).alias("unique_hash")


def pick_new_lines(lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The same rows as ``first_new_lines`` gives, for loads too large to be moved.

    Only fingerprints are brought together; the lines, which have a unique
    ``place``, are then picked where they are.
    """
    order = input_order(lines)
    keys = lines.select(fingerprint_bytes(), F.col(order).alias("_order"), "place", F.lit(1).alias("_new"))
    if stored is not None:
        keys = keys.unionByName(stored.select(fingerprint_bytes(), F.lit(0).alias("_new")), allowMissingColumns=True)
    w = Window.partitionBy("unique_hash").orderBy("_new", "_order")
    first = keys.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1 and _new = 1")
    return marked_rows(lines, materialize(mark_ids(first, "place")), "place")


class SalesWarehouse:
    """One warehouse root and the load steps that fill it."""

    def __init__(self, spark: SparkSession, root: str, policy: str = QUARANTINE):
        if policy not in (STRICT, QUARANTINE):
            raise ValueError(f"unknown policy {policy!r}")
        self.spark = spark
        self.store = WarehouseStore(spark, root)
        self.policy = policy
        self.run_id = uuid.uuid4().hex
        self.started = dt.datetime.now().replace(microsecond=0)
        self.summaries: dict[str, SourceSummary] = {}
        self._pending: tuple[list | None, DataFrame] | None = None

    # ------------------------------------------------------------- quarantine

    def set_aside(self, table_name: str, rows: DataFrame) -> int:
        """Append (row_id, rule) rows to the quarantine; returns how many rows were set aside.

        Rows from files also bring source_file, line_no and fields.
        Rows already recorded by an earlier run are not recorded again.  The
        count covers every given row and is taken during the write.
        """
        obs = Observation(f"set_aside_{table_name}")
        tagged = rows.select(
            F.lit(table_name).alias("table_name"),
            F.col("row_id").cast("long").alias("row_id"),
            F.col("rule"),
            F.lit(self.run_id).alias("run_id"),
            *[
                (F.col(given) if given in rows.columns else F.lit(None)).cast(kind).alias(name)
                for given, kind, name in (("source_file", "string", "source_file"), ("line_no", "long", "row_no"), ("fields", "string", "fields"))
            ],
        ).observe(obs, F.count(F.lit(1)).alias("rows"))
        if self.store.current_path("quarantine") is not None:
            known = self.store.read("quarantine").filter(F.col("table_name") == table_name)
            tagged = tagged.join(
                known.select("table_name", "row_id", "rule"), ["table_name", "row_id", "rule"], "left_anti"
            )
        self.store.append("quarantine", tagged, "table_name")
        return int(obs.get.get("rows", 0))

    def set_aside_files(self, table_name: str, rejected: DataFrame, root: str) -> int:
        """Set aside rows that a reader of files below ``root`` rejected."""
        return self.set_aside(
            table_name, with_line_ids(rejected, root).withColumnsRenamed({"line_id": "row_id", "reason": "rule"})
        )

    def _small(self, table: str) -> bool:
        """A stored dimension is broadcast when its files are under the byte limit."""
        return self.store.size_bytes(table) <= MAX_BROADCAST_BYTES

    # ----------------------------------------------------------- curated data

    def load_professionals(self, staff: DataFrame) -> tuple[int, int]:
        """Load the staff register; returns (loaded, set aside), which add up to its rows.

        A professional known already, from sales or an earlier register, keeps
        the id and takes the register's terms.  Those hold for sales loaded
        from then on; stored facts keep the terms they were built with.
        """
        dim, aside = dims.load_professionals(staff)
        obs = Observation("professionals_loaded")
        if self.store.current_path("dim_professionals") is not None:
            existing = self.store.read("dim_professionals")
            dim = dims.keep_professional_ids(dim, existing)
            others = anti_join(existing, dim, "professional_name")
            version = others.unionByName(dim.observe(obs, F.count(F.lit(1)).alias("rows")))
        else:
            version = dim.observe(obs, F.count(F.lit(1)).alias("rows"))
        self.store.write_version("dim_professionals", version)
        n_aside = self.set_aside("staff", aside)
        return int(obs.get.get("rows", 0)), n_aside

    def service_dimension_from(self, catalog: DataFrame) -> tuple[DataFrame, bool]:
        """The service dimension a quarantine catalog load would produce (checkpointed, not
        written to the warehouse), and whether it is small enough to broadcast."""
        dim, rows = materialize_counted(dims.build_services(dims.screen_catalog(catalog)))
        return dim, rows <= MAX_BROADCAST_ROWS

    def load_commission_overrides(
        self, overrides: DataFrame, services: tuple[DataFrame, bool] | None = None
    ) -> tuple[int, int]:
        """Resolve rate overrides to ids and upsert them by (professional, service); later entries win."""
        profs = self.store.read("dim_professionals")
        if services is None:
            services = (self.store.read("dim_services"), self._small("dim_services"))
        small = (self._small("dim_professionals"), services[1])
        kept, aside = dims.load_commission_overrides(overrides, profs, services[0], small)
        obs = Observation("exceptions_loaded")
        kept = kept.observe(obs, F.count(F.lit(1)).alias("rows"))
        if self.store.current_path("dim_commission_exceptions") is None:
            latest = kept
        else:
            existing = self.store.read("dim_commission_exceptions")
            merged = existing.withColumn("_new", F.lit(0)).unionByName(kept.withColumn("_new", F.lit(1)))
            w = Window.partitionBy("professional_id", "service_id").orderBy(
                F.col("created_at").desc(), F.col("_new").desc()
            )
            latest = merged.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank", "_new")
        self.store.write_version("dim_commission_exceptions", latest)
        n_aside = self.set_aside("commission_overrides", aside)
        return int(obs.get.get("rows", 0)), n_aside

    def load_expenses(self, entries: DataFrame) -> tuple[int, int]:
        """Append valid expense entries not yet loaded; set the others aside."""
        screened = screen_expenses(entries)
        kept = screened.filter(F.col("reason").isNull()).drop("reason")
        if self.store.current_path("fact_expenses") is not None:
            kept = anti_join(kept, self.store.read("fact_expenses"), "expense_id")
        n = self.store.append("fact_expenses", kept)
        aside = screened.filter(F.col("reason").isNotNull()).select(
            F.col("expense_id").alias("row_id"), F.col("reason").alias("rule")
        )
        return n, self.set_aside("expense_entries", aside)

    def load_curated_tables(
        self, staff: DataFrame, overrides: DataFrame, catalog: DataFrame, expenses: DataFrame
    ) -> DataFrame:
        """Load professionals, commission exceptions and expenses; one summary row per table."""
        p = self.load_professionals(staff)
        # Rules refer to the stored services; only a warehouse without any takes the ids a first catalog load will give.
        stored = self.store.current_path("dim_services") is not None
        e = self.load_commission_overrides(overrides, None if stored else self.service_dimension_from(catalog))
        x = self.load_expenses(expenses)
        rows = [
            ("dim_professionals", *p),
            ("dim_commission_exceptions", *e),
            ("fact_expenses", *x),
        ]
        return self.spark.createDataFrame(rows, "table_name string, loaded_rows bigint, set_aside_rows bigint")

    # ---------------------------------------------------------------- catalog

    def load_service_catalog(self, catalog: DataFrame) -> SourceSummary:
        """Upsert the catalog into the service dimension as a new version (last line per name wins)."""
        summary = SourceSummary("catalog")
        stats = catalog.agg(F.count(F.lit(1)), F.countDistinct("source_file")).first()
        summary.rows_read, summary.files_found = int(stats[0]), int(stats[1])
        screened = dims.screen_catalog(catalog)
        bad = dims.catalog_set_aside(screened)
        if self.policy == STRICT and bad.limit(1).count():
            summary.skipped = True
            self.summaries["catalog"] = summary
            return summary
        obs = Observation("services_added")
        if self.store.current_path("dim_services") is None:
            dim = dims.build_services(screened).observe(obs, F.count(F.lit(1)).alias("rows"))
        else:
            upserted = dims.upsert_services(self.store.read("dim_services"), screened)
            added = F.sum(F.when(~F.col("existed"), 1).otherwise(0))
            dim = upserted.observe(obs, F.coalesce(added, F.lit(0)).alias("rows")).drop("existed")
        self.store.write_version("dim_services", dim)
        summary.rows_appended = int(obs.get.get("rows", 0))
        if self.policy == QUARANTINE:
            summary.rows_set_aside = self.set_aside("catalog_lines", bad)
        self.summaries["catalog"] = summary
        return summary

    # -------------------------------------------------------------- raw sales

    def load_raw_sales(self, report: DataFrame, loaded_at: str | None = None) -> tuple[SourceSummary, list | None]:
        """Append one raw row per new fingerprint, loaded now or at the moment in the field ``loaded_at`` of the lines' order.

        The batch is typed once and checkpointed; the strict check, the raw
        append and the quarantine all read that checkpoint.  Returns the
        summary and the service months the batch touches, with those an earlier
        stopped run left without facts (None when the raw table was empty
        before, meaning every month).
        """
        summary = SourceSummary("sales")
        self._pending = None
        summary.files_found = int(report.select("source_file").distinct().count())
        # Stored with each line, as ids must not depend on how the stored batch is read.
        with settings(report.sparkSession, SMALL_READS):
            typed, summary.rows_read = materialize_counted(type_sales(report).withColumn("place", F.monotonically_increasing_id()))
        rejected = typed.filter(F.col("reject_reason").isNotNull())
        if self.policy == STRICT and rejected.limit(1).count():
            raise SalesRejected("sales lines with unreadable fields; nothing of sales was loaded")
        # Ids of rejected and repeated lines stay unused.
        base = self.reserve_raw_ids(((typed.agg(F.max("place")).first()[0] or 0) >> 33) + 1)
        valid = typed.filter(F.col("reject_reason").isNull()).withColumns(
            {"id": F.col("place") + F.lit(base + 1), "service_month": month_start(F.col("service_date"))}
        ).drop("reject_reason", "fields")
        lines = {month: n for month, n in valid.groupBy("service_month").count().collect()}
        months = stored = None
        if self.store.current_path("raw_sales") is not None:
            months = list(lines)
            stored = self.raw_of(months).select("service_month", "unique_hash")
        if summary.rows_read > MAX_MOVED_LINES:
            winners = pick_new_lines(valid, stored)
        else:
            winners = first_new_lines(valid.drop("place"), stored, lines)
        months = self.note_unfinished(months)
        rows = winners.select(
            "id",
            *[c for c in RAW_COLUMNS if c != "unique_hash"],
            F.lit(SOURCE_REPORT).alias("source_report"),
            (F.col(f"line_order.{loaded_at}") if loaded_at else F.lit(self.started)).cast("timestamp_ntz").alias("extracted_at"),
            "unique_hash",
            "service_month",
        )
        summary.rows_appended = self.store.append("raw_sales", rows, "service_month", arranged=True)
        if self.policy == QUARANTINE:
            places = ["line_order.*", "fields"] if "line_order" in rejected.columns else []
            aside = rejected.select(F.col("line_id").alias("row_id"), F.col("reject_reason").alias("rule"), *places)
            summary.rows_set_aside = self.set_aside("report_lines", aside)
        self.summaries["sales"] = summary
        return summary, months

    def _unfinished(self) -> str:
        return f"{self.store.path('raw_sales')}/_months_without_facts"

    def note_unfinished(self, months: list | None) -> list | None:
        """Record, before raw rows are appended, which months will need facts; returns them with those still recorded."""
        noted = read_marker(self.spark, self._unfinished()) or ""
        if months is not None:
            months = None if noted == "all" else sorted({*months, *(dt.date.fromisoformat(m) for m in noted.split(",") if m)})
        write_marker(self.spark, self._unfinished(), "all" if months is None else ",".join(map(str, months)))
        return months

    def note_finished(self, months: list | None) -> None:
        """Clear the record once the facts of its months are stored."""
        noted = read_marker(self.spark, self._unfinished()) or ""
        if noted and (months is None or {*noted.split(",")} <= {*map(str, months)}):
            write_marker(self.spark, self._unfinished(), "")

    def reserve_raw_ids(self, partitions: int) -> int:
        """Reserve an id range for a batch of so many partitions and return its base.

        Raw ids are ``base + 1`` and the line's ``monotonically_increasing_id()``, all below
        ``base + (partitions + 1) * 2^33``.  That bound is recorded before the
        append starts, so the next load starts above every id this one can
        write, even if it stops half way.  Without a record (a table written
        before records were kept) the base is the table's largest id.
        """
        previous = read_marker(self.spark, self.store.id_marker("raw_sales"))
        if previous:
            base = int(previous)
        elif self.store.current_path("raw_sales") is not None:
            base = dims.max_id(self.store.read("raw_sales"), "id")
        else:
            base = 0
        write_marker(self.spark, self.store.id_marker("raw_sales"), str(base + ((partitions + 1) << 33)))
        return base

    # ------------------------------------------------------------------ facts

    def pending_raw(self, months: list | None) -> DataFrame:
        """Raw rows (in the given months, or all) that have no fact yet.

        Which ones is worked out once for all steps between a raw load and its facts.
        """
        if self._pending and self._pending[0] == months:
            return self._pending[1]
        raw = self.raw_of(months)
        if self.store.current_path("fact_sales") is None:
            return raw
        facts = self.store.read("fact_sales")
        if months is not None:
            facts = facts.filter(F.col("service_month").isin(months))
        without = anti_join(raw.select("id", fingerprint_bytes()), facts.select(fingerprint_bytes()), "unique_hash")
        self._pending = (months, marked_rows(raw, materialize(mark_ids(without, "id")), "id"))
        return self._pending[1]

    def raw_of(self, months: list | None) -> DataFrame:
        """Stored raw rows of the given months, or all."""
        raw = self.store.read("raw_sales")
        return raw if months is None else raw.filter(F.col("service_month").isin(months))

    def seed_professionals(self, months: list | None = None) -> int:
        """Add professionals named in pending raw sales but missing from the dimension."""
        dim = self.store.read("dim_professionals")
        obs = Observation("professionals_seeded")
        seeded = dims.seed_professionals(self.pending_raw(months), dim).observe(obs, F.count(F.lit(1)).alias("rows"))
        self.store.write_version("dim_professionals", dim.unionByName(seeded))
        return int(obs.get.get("rows", 0))

    def reload_facts(self, months: list) -> SourceSummary:
        """Replace the facts of whole months by new ones at today's rates, costs and categories.

        Corrects months that were loaded with wrong terms; all other months
        stay frozen, and raw sales and dimensions are only read.  The months
        are noted before their facts are replaced, so after a stop part way
        this job, or the next load, completes them.
        """
        self.note_unfinished(months)
        return self.refresh_facts(months, replace=True)

    def refresh_facts(
        self, months: list | None = None, replace: bool = False, history: tuple[DataFrame, DataFrame] | None = None
    ) -> SourceSummary:
        """Append frozen facts for pending raw rows, computed with today's dimensions.

        With ``replace`` all raw rows of the given months count as pending, and
        their facts take the place of the stored ones.  With ``history``, of
        services and commission rules, facts get the terms of their load time.

        Building facts takes no shuffle where the dimensions are small, so they
        are not stored in between: the quarantine works out its texts again.
        """
        summary = SourceSummary("facts")
        raw = self.raw_of(months) if replace else self.pending_raw(months)
        professionals, extra = self.store.read("dim_professionals"), ("level", "line_id")
        if history:
            sized = [materialize_counted(terms) for terms in history]
            small = self._small("dim_professionals"), *[rows <= MAX_BROADCAST_ROWS for _, rows in sized]
            facts = build_past_facts(raw, professionals, *[terms for terms, _ in sized], extra=extra, small=small)
        else:
            small = tuple(self._small(t) for t in ("dim_professionals", "dim_services", "dim_commission_exceptions"))
            facts = build_fact_sales(
                raw,
                professionals,
                self.store.read("dim_services"),
                self.store.read("dim_commission_exceptions"),
                extra=extra,
                small=small,
            )
        checked = fact_bounds_violation(facts)
        too_long = checked.filter(F.col("bounds_rule").isNotNull())
        if self.policy == STRICT:
            if too_long.limit(1).count():
                raise FactBoundsExceeded("fact values too long for the fact table; no facts were loaded")
        obs = Observation("facts_built")
        good = checked.observe(obs, F.count(F.lit(1)).alias("rows")).filter(F.col("bounds_rule").isNull())
        rows = good.drop("line_id").withColumnRenamed("level", "commission_level").withColumn(
            "created_at", F.lit(self.started).cast("timestamp_ntz")
        )
        write = self.store.replace_partitions if replace else self.store.append
        # Stored raw rows lie month by month, and lookups in small dimensions leave them there.
        with settings(self.spark, SMALL_READS):
            summary.rows_appended = write("fact_sales", rows, "service_month", all(small))
        summary.rows_read = int(obs.get.get("rows", 0))
        self._pending = None
        self.note_finished(months)
        if self.policy == QUARANTINE:
            aside = too_long.select(F.col("line_id").alias("row_id"), F.col("bounds_rule").alias("rule"))
            summary.rows_set_aside = self.set_aside("raw_sales", aside)
        self.summaries["facts"] = summary
        return summary

    def onboard_commissions(self, seeded_above: int) -> DataFrame:
        """Give professionals with ids above ``seeded_above`` one rule per service at its default rate.

        The rules join the exception table, so they outrank a fixed rate in
        later facts.  Returns the added rules.
        """
        profs = self.store.read("dim_professionals").filter(F.col("professional_id") > seeded_above)
        exceptions = self.store.read("dim_commission_exceptions")
        rules = dims.onboard_commissions(profs, self.store.read("dim_services"), exceptions).withColumn(
            "created_at", F.lit(self.started).cast("timestamp_ntz")
        )
        added = materialize(rules)
        if not added.isEmpty():
            self.store.write_version("dim_commission_exceptions", exceptions.unionByName(added))
        return added

    # ------------------------------------------------------------ whole runs

    def refresh(self, catalog: DataFrame, report: DataFrame, onboard: bool = False) -> list[SourceSummary]:
        """Catalog, raw sales, professional seeding, then facts (the curated tables are loaded separately).

        With ``onboard`` the professionals seeded in this run get default-rate
        commission rules before their facts are computed.
        """
        self.load_service_catalog(catalog)
        _, months = self.load_raw_sales(report)
        before = dims.max_id(self.store.read("dim_professionals"), "professional_id") if onboard else 0
        self.seed_professionals(months)
        if onboard:
            self.onboard_commissions(before)
        self.refresh_facts(months)
        return [self.summaries[k] for k in ("catalog", "sales", "facts") if k in self.summaries]

    def rebuild(self, staff: DataFrame, overrides: DataFrame, catalog: DataFrame, report: DataFrame) -> None:
        """Fill an empty warehouse from all past exports, as if each had been loaded on its day.

        A sale counts from its earliest export, and its fact has the costs and
        rates known then; the stored dimensions hold the latest ones.
        ``catalog`` and ``report`` have ``exported_at``.  A later refresh with
        the same exports adds nothing.
        """
        dated = [lines.withColumn("line_order", F.struct("exported_at", "line_id")) for lines in (catalog, report)]
        self.load_professionals(staff)
        self.load_service_catalog(dated[0])
        self.load_commission_overrides(overrides)
        services = self.store.read("dim_services")
        # Rules are for professionals of the register, so they are read before sales add others.
        history = service_history(dated[0], services), exception_history(overrides, self.store.read("dim_professionals"), services)
        _, months = self.load_raw_sales(dated[1], "exported_at")
        self.seed_professionals(months)
        self.refresh_facts(months, history=history)

    def summary_frame(self) -> DataFrame:
        """The run summary per source as a DataFrame."""
        rows = [asdict(self.summaries[k]) for k in ("catalog", "sales", "facts") if k in self.summaries]
        return self.spark.createDataFrame(
            [tuple(r.values()) for r in rows],
            "source string, files_found bigint, rows_read bigint, rows_appended bigint, "
            "rows_set_aside bigint, skipped boolean",
        )

    # ---------------------------------------------------------------- reading

    def terms_report(self, before: str, old_files: DataFrame) -> DataFrame:
        """Professionals with their present terms, and lines and commission of facts built before and after they changed.

        ``before`` is the version of the dimension from which ``existed`` is
        told; ``old_files`` are the files of the earlier facts.
        """
        facts, old = self.store.with_age("fact_sales", old_files), F.col("old")
        owed = lambda which: F.coalesce(F.sum(F.when(which, F.col("commission_value"))), F.lit(0))
        sums = facts.groupBy("professional_name").agg(
            F.count_if(old).alias("old_lines"), owed(old).alias("old_commission"),
            F.count_if(~old).alias("new_lines"), owed(~old).alias("new_commission"),
        )
        known = self.store.read("dim_professionals", before).select("professional_name", F.lit(True).alias("existed"))
        now = self.store.read("dim_professionals").join(known, "professional_name", "left").join(sums, "professional_name", "left")
        count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
        amount = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c)
        return now.select(
            *dims.PROFESSIONAL_COLUMNS[1:], F.col("existed").isNotNull().alias("existed"),
            count("old_lines"), amount("old_commission"), count("new_lines"), amount("new_commission"),
        )

    def fact_sales(self) -> DataFrame:
        """The stored fact table."""
        return self.store.read("fact_sales")

    def raw_sales(self) -> DataFrame:
        """The stored raw sales table."""
        return self.store.read("raw_sales")


def init_warehouse(spark: SparkSession, root: str, view_prefix: str = "") -> DataFrame:
    """Create the empty warehouse under ``root`` and register it for SQL in this session.

    Every table is created empty with its schema; each is registered as a
    temporary view named after its layer and table (``raw_sales``,
    ``dw_fact_sales``, ...), plus ``staging_sales``, the staging view over raw
    sales.  Returns one row per object: layer, name, kind and location.
    """
    store = WarehouseStore(spark, root)
    rows = []
    for table, (rel, _, versioned) in TABLES.items():
        store.ensure(table)
        layer = rel.split("/")[0]
        view = f"{view_prefix}{layer}_{rel.split('/')[1]}"
        store.read(table).createOrReplaceTempView(view)
        rows.append((layer, view, "versioned table" if versioned else "append-only table", store.path(table)))
    staged = stage_sales(store.read("raw_sales"))
    staged.createOrReplaceTempView(f"{view_prefix}staging_sales")
    rows.append(("staging", f"{view_prefix}staging_sales", "view", store.path("raw_sales")))
    return spark.createDataFrame(rows, "layer string, name string, kind string, location string")


def refresh_from_exports(
    spark: SparkSession,
    warehouse_root: str,
    catalog_dir: str | None,
    sales_dir: str,
    policy: str = QUARANTINE,
    staff: DataFrame | None = None,
    overrides: DataFrame | None = None,
) -> SalesWarehouse:
    """End-to-end load from export folders: catalog CSVs, sales CSVs, seeding, facts.

    The staff register and the commission overrides, where given, are loaded
    before the sales, so that the new facts follow them.

    A missing catalog folder is skipped (the run goes on with the stored
    catalog).  Sales rows too short for their file's header, and rows of any
    file that lacks an expected column, are set aside with their file, row and
    reason in quarantine mode; in strict mode such sales fail the run and such
    a catalog is skipped.  Files count in path order and rows in file order:
    the first copy of a repeated sale wins, and the last row of a service.
    """
    wh = SalesWarehouse(spark, warehouse_root, policy)
    if staff is not None:
        wh.load_professionals(staff)
    if catalog_dir and path_exists(spark, catalog_dir):
        catalog_rows, unbound = read_catalog_csv(spark, catalog_dir)
        if policy == QUARANTINE:
            wh.set_aside_files("catalog_csv", unbound, catalog_dir)
        if policy == QUARANTINE or unbound.isEmpty():
            wh.load_service_catalog(with_line_ids(catalog_rows, catalog_dir))
    if overrides is not None:
        wh.load_commission_overrides(overrides)
    load_sales_files(wh, sales_dir)
    return wh


def load_raw_files(wh: SalesWarehouse, root: str, folder: str = "") -> list | None:
    """Load the raw sales of the exports below ``root``, or below one ``folder`` of it; returns the months they touch.

    Rows that cannot be loaded are listed once, by their file's path below
    ``root``, however often they are loaded again.
    """
    rows, rejected = read_sales_csv(wh.spark, f"{root}/{folder}" if folder else root)
    if wh.policy == STRICT and not rejected.isEmpty():
        raise SalesRejected("sales rows that their file's header does not fit; nothing of sales was loaded")
    if folder:
        rows, rejected = (r.withColumn("source_file", F.concat(F.lit(f"{folder}/"), "source_file")) for r in (rows, rejected))
    if wh.policy == QUARANTINE:
        wh.set_aside_files("sales_csv", rejected, root)
    return wh.load_raw_sales(with_line_ids(rows, root))[1]


def load_sales_files(wh: SalesWarehouse, sales_dir: str) -> None:
    """Load a folder of sales exports into the warehouse, facts included."""
    months = load_raw_files(wh, sales_dir)
    wh.seed_professionals(months)
    wh.refresh_facts(months)


def load_deliveries(wh: SalesWarehouse, root: str, folders: list[str]) -> DataFrame:
    """Load the raw sales of deliveries, folder by folder, and return all rows of files set aside so far.

    One row per CSV row: ``source_file`` below ``root``, ``row_no`` (the header
    is 1) and ``reason``: 'short' for fewer fields than the header, otherwise
    the first field that cannot be read.
    """
    for folder in folders:
        load_raw_files(wh, root, folder)
    reason = F.when(F.col("rule") == "short_row", "short").otherwise(F.col("rule")).alias("reason")
    return wh.store.read("quarantine").filter(F.col("table_name").isin("sales_csv", "report_lines")).select("source_file", "row_no", reason)
