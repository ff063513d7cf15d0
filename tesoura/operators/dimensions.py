"""Dimension builders: professionals, services, commission exceptions, seeding and upserts.

Dimensions are small (one row per professional, service or rate rule), so
their ids come from an ordered numbering and they are broadcast to the large
sales side after a size check (see ``joins.lookup_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesoura.functions.numbers import MONEY, PERCENT
from tesoura.functions.text import catalog_key, repair_utf8
from tesoura.operators.catalog import clean_catalog
from tesoura.operators.joins import dense_ids, fits_broadcast, input_order, lookup_join

# Allowed contract models of a professional (case and accents count).
CONTRACT_MODELS = ("PJ", "CLT", "Sócio")

# Contract model and state given to professionals first seen in sales.
SEEDED_CONTRACT_MODEL = "PJ"

PROFESSIONAL_COLUMNS = (
    "professional_id",
    "professional_name",
    "contract_model",
    "monthly_fixed_cost",
    "fixed_commission_rate",
    "hire_date",
    "is_active",
)

SERVICE_COLUMNS = (
    "service_id",
    "service_name",
    "base_category",
    "base_price",
    "avg_cost",
    "duration_seconds",
    "default_commission_percentage",
    "is_active",
)

EXCEPTION_COLUMNS = (
    "professional_id",
    "service_id",
    "professional_name",
    "service_name",
    "commission_percentage",
    "created_at",
)


def max_id(df: DataFrame, col: str) -> int:
    """Largest id in ``df`` (0 when empty); one aggregate, one value to the driver."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


# ---------------------------------------------------------------- professionals


def screen_staff(staff: DataFrame) -> DataFrame:
    """Staff register rows with ``reason``: NULL when kept, else the first failing rule.

    Rules in order: 'required' (no name), 'domain' (contract model outside the
    list; NULL passes), 'bounds' (monthly cost too large for money), 'unique'
    (name already held by an earlier kept row).
    """
    name, model, cost = F.col("professional_name"), F.col("contract_model"), F.col("monthly_fixed_cost")
    first = (
        F.when(name.isNull(), F.lit("required"))
        .when(model.isNotNull() & ~model.isin(*CONTRACT_MODELS), F.lit("domain"))
        .when(cost.isNotNull() & cost.try_cast(MONEY).isNull(), F.lit("bounds"))
    )
    w = Window.partitionBy("professional_name", "_passes").orderBy("entry_id")
    return (
        staff.withColumn("_first", first)
        .withColumn("_passes", F.col("_first").isNull())
        .withColumn("_rank", F.row_number().over(w))
        .withColumn(
            "reason",
            F.coalesce(F.col("_first"), F.when(F.col("_rank") > 1, F.lit("unique"))),
        )
        .drop("_first", "_passes", "_rank")
    )


def load_professionals(staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension rows, set-aside rows with entry_id and rule) from the staff register."""
    screened = screen_staff(staff)
    kept = screened.filter(F.col("reason").isNull())
    dim = dense_ids(kept, "professional_id", ["entry_id"]).select(
        "professional_id",
        "professional_name",
        "contract_model",
        F.col("monthly_fixed_cost").cast(MONEY).alias("monthly_fixed_cost"),
        F.col("fixed_commission_rate").cast(PERCENT).alias("fixed_commission_rate"),
        "hire_date",
        "is_active",
    )
    aside = screened.filter(F.col("reason").isNotNull()).select(
        F.col("entry_id").alias("row_id"), F.col("reason").alias("rule")
    )
    return dim, aside


def keep_professional_ids(register: DataFrame, dim: DataFrame) -> DataFrame:
    """Register rows under the ids that ``dim`` has for their names; new names go above its largest id."""
    known = dim.select("professional_name", F.col("professional_id").alias("_known_id"))
    new_id = (F.col("professional_id") + F.lit(max_id(dim, "professional_id"))).cast("int")
    return (
        lookup_join(register, known, "professional_name", "left")
        .withColumn("professional_id", F.coalesce("_known_id", new_id))
        .select(*PROFESSIONAL_COLUMNS)
    )


def distinct_professionals(raw: DataFrame) -> DataFrame:
    """Distinct professional names of raw sales after encoding repair (no trimming or case folding)."""
    return raw.select(repair_utf8(F.col("professional_name")).alias("professional_name")).distinct()


def seed_professionals(raw: DataFrame, dim: DataFrame, start_after: int | None = None) -> DataFrame:
    """New dimension rows for names in raw sales that the dimension lacks.

    Seeded professionals are active contractors with no costs or rates.  NULL
    names are skipped, '' is kept.  Ids continue above the dimension's largest.
    """
    names = distinct_professionals(raw).filter(F.col("professional_name").isNotNull())
    new = lookup_join(names, dim.select("professional_name"), "professional_name", "left_anti")
    base = max_id(dim, "professional_id") if start_after is None else start_after
    return dense_ids(new, "professional_id", ["professional_name"], base).select(
        "professional_id",
        "professional_name",
        F.lit(SEEDED_CONTRACT_MODEL).alias("contract_model"),
        F.lit(None).cast(MONEY).alias("monthly_fixed_cost"),
        F.lit(None).cast(PERCENT).alias("fixed_commission_rate"),
        F.lit(None).cast("date").alias("hire_date"),
        F.lit(True).alias("is_active"),
    )


# --------------------------------------------------------------------- services


def screen_catalog(catalog: DataFrame) -> DataFrame:
    """Cleaned catalog lines with ``reason``: 'duration', the overflowing column, or NULL."""
    clean = clean_catalog(catalog)
    reason = F.when(~F.col("duration_valid"), F.lit("duration")).otherwise(F.col("overflow"))
    return clean.withColumn("reason", reason)


def latest_per_service(lines: DataFrame) -> DataFrame:
    """The last line for each cleaned service name."""
    w = Window.partitionBy("service_name").orderBy(F.col(input_order(lines)).desc())
    return lines.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


SERVICE_ATTRIBUTES = (
    "base_category",
    "base_price",
    "avg_cost",
    "duration_seconds",
    "default_commission_percentage",
)


def build_services(screened: DataFrame) -> DataFrame:
    """Service dimension from screened catalog lines (the good ones): last line per name wins."""
    good = screened.filter(F.col("reason").isNull())
    latest = latest_per_service(good)
    return dense_ids(latest, "service_id", ["service_name"]).select(
        "service_id", "service_name", *SERVICE_ATTRIBUTES, F.lit(True).alias("is_active")
    )


def catalog_set_aside(screened: DataFrame) -> DataFrame:
    """Screened catalog lines that cannot load, as (row_id, rule)."""
    return screened.filter(F.col("reason").isNotNull()).select(
        F.col("line_id").alias("row_id"), F.col("reason").alias("rule")
    )


def upsert_services(dim: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Type-1 upsert of a cleaned catalog batch into a service dimension.

    Names in the batch take every attribute from their last batch line (even
    NULL or 0); other names keep theirs.  Ids and ``is_active`` of existing
    names never change; new names get new ids and are active.  Nothing is
    deleted.  Adds ``existed``.
    """
    latest = latest_per_service(batch_lines.filter(F.col("reason").isNull()))
    incoming = latest.select(
        "service_name", *[F.col(c).alias(f"_new_{c}") for c in SERVICE_ATTRIBUTES], F.lit(True).alias("_in_batch")
    )
    old = dim.withColumn("_in_dim", F.lit(True))
    merged = old.join(incoming, "service_name", "full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    in_dim = F.col("_in_dim").isNotNull()
    out = merged.select(
        "service_id",
        "service_name",
        *[F.when(in_batch, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in SERVICE_ATTRIBUTES],
        F.when(in_dim, F.col("is_active")).otherwise(F.lit(True)).alias("is_active"),
        in_dim.alias("existed"),
    )
    base = max_id(dim, "service_id")
    existing = out.filter("existed")
    new = dense_ids(out.filter("NOT existed").drop("service_id"), "service_id", ["service_name"], base)
    return existing.unionByName(new)


# ------------------------------------------------------------ commission rules


def screen_overrides(
    overrides: DataFrame,
    professionals: DataFrame,
    services: DataFrame,
    small: tuple[bool | None, bool | None] = (None, None),
) -> DataFrame:
    """Commission override rows resolved to dimension ids, with ``reason``.

    'required' when the rate is NULL; 'reference' when the professional or
    the service (stripped, upper-cased) is unknown; 'unique' for all but the
    latest entry (by created_at, then entry_id) of a (professional, service) pair.
    """
    prof = professionals.select("professional_name", "professional_id")
    serv = services.select(F.col("service_name").alias("_service_key"), "service_id")
    keyed = overrides.withColumn("_service_key", catalog_key(F.col("service_name")))
    joined = lookup_join(
        lookup_join(keyed, prof, "professional_name", small=small[0]), serv, "_service_key", small=small[1]
    )
    first = F.when(F.col("commission_percentage").isNull(), F.lit("required")).when(
        F.col("professional_id").isNull() | F.col("service_id").isNull(), F.lit("reference")
    )
    w = Window.partitionBy("professional_id", "service_id", "_passes").orderBy(
        F.col("created_at").desc(), F.col("entry_id").desc()
    )
    return (
        joined.withColumn("_first", first)
        .withColumn("_passes", F.col("_first").isNull())
        .withColumn("_rank", F.row_number().over(w))
        .withColumn("reason", F.coalesce(F.col("_first"), F.when(F.col("_rank") > 1, F.lit("unique"))))
        .drop("_first", "_passes", "_rank")
    )


def load_commission_overrides(
    overrides: DataFrame,
    professionals: DataFrame,
    services: DataFrame,
    small: tuple[bool | None, bool | None] = (None, None),
) -> tuple[DataFrame, DataFrame]:
    """(exception rows, set-aside rows with entry_id and rule)."""
    screened = screen_overrides(overrides, professionals, services, small)
    kept = screened.filter(F.col("reason").isNull()).select(
        "professional_id",
        "service_id",
        "professional_name",
        F.col("_service_key").alias("service_name"),
        F.col("commission_percentage").cast(PERCENT).alias("commission_percentage"),
        "created_at",
    )
    aside = screened.filter(F.col("reason").isNotNull()).select(
        F.col("entry_id").alias("row_id"), F.col("reason").alias("rule")
    )
    return kept, aside


def onboard_commissions(new_professionals: DataFrame, services: DataFrame, exceptions: DataFrame) -> DataFrame:
    """One rule per (new professional, service) at the service's default rate.

    Services without a default rate and pairs that already have a rule are
    skipped.  The result is by definition every pairing of the two small
    dimensions (new professionals of one run, rated services), so the
    services side is broadcast once its size is proven.
    """
    rated = services.filter(F.col("default_commission_percentage").isNotNull()).select(
        "service_id", "service_name", "default_commission_percentage"
    )
    side = F.broadcast(rated) if fits_broadcast(rated) else rated
    pairs = new_professionals.select("professional_id", "professional_name").crossJoin(side)
    fresh = pairs.join(exceptions.select("professional_id", "service_id"), ["professional_id", "service_id"], "left_anti")
    return fresh.select(
        "professional_id",
        "service_id",
        "professional_name",
        "service_name",
        F.col("default_commission_percentage").alias("commission_percentage"),
    )
