"""The warehouse model computed straight from input tables, without writing a warehouse.

``WarehouseModel`` holds the dimensions and facts that a quarantine refresh
of an empty warehouse stores: the same operators, evaluated as one Spark plan
per question.  Dimensions are materialized by checkpoint (they are small,
every fact join reuses them, and their row counts prove them broadcastable);
raw sales and facts stay lazy so each question scans and aggregates the sales
once.

Professionals first seen in sales get a dimension row (and an id) only when a
question needs their ids: seeding has no effect on any amount, because a
seeded professional has no fixed rate and no exception.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.operators import dimensions as dims
from tesoura.operators.facts import FACT_COLUMNS, build_fact_sales, fact_bounds_violation
from tesoura.operators.joins import MAX_BROADCAST_ROWS
from tesoura.operators.sales_typing import type_sales
from tesoura.plans.warehouse import first_line_per_hash
from tesoura.sources import tables as T
from tesoura.sources.storage import materialize_counted


@dataclass
class WarehouseModel:
    typed: DataFrame  # every report line typed, with reject_reason
    raw: DataFrame  # first valid line per fingerprint
    staff_professionals: DataFrame  # professionals loaded from the staff register
    services: DataFrame
    exceptions: DataFrame
    small: dict[str, bool] = field(default_factory=dict)
    _professionals: DataFrame | None = None

    @property
    def staged_input(self) -> DataFrame:
        """Valid typed lines (before deduplication)."""
        return self.typed.filter(F.col("reject_reason").isNull())

    @property
    def professionals(self) -> DataFrame:
        """Staff plus professionals seeded from raw sales (materialized on first use)."""
        if self._professionals is None:
            seeded = dims.seed_professionals(self.raw, self.staff_professionals)
            self._professionals, rows = materialize_counted(self.staff_professionals.unionByName(seeded))
            self.small["professionals"] = rows <= MAX_BROADCAST_ROWS
        return self._professionals

    def sizes(self, seeded: bool) -> tuple[bool | None, bool | None, bool | None]:
        """Known broadcast flags for (professionals, services, exceptions)."""
        prof = "professionals" if seeded else "staff_professionals"
        return (self.small.get(prof), self.small.get("services"), self.small.get("exceptions"))

    def facts(self, with_level: bool = False, with_ids: bool = True) -> DataFrame:
        """Facts a quarantine refresh stores: every raw row except those too long for the fact table.

        Without ``with_ids`` professionals first seen in sales keep a NULL id
        (every amount is the same), which spares the seeding pass.
        """
        extra = ("level",) if with_level else ()
        profs = self.professionals if with_ids else self.staff_professionals
        built = fact_bounds_violation(
            build_fact_sales(
                self.raw, profs, self.services, self.exceptions, extra=extra, small=self.sizes(with_ids)
            )
        )
        return built.filter(F.col("bounds_rule").isNull()).select(*FACT_COLUMNS, *extra)


def model_from_tables(spark: SparkSession, tables_dir: str) -> WarehouseModel:
    """Build the model from the input tables under ``tables_dir``."""
    typed = type_sales(T.report_lines(spark, tables_dir))
    raw = first_line_per_hash(typed.filter(F.col("reject_reason").isNull()))
    staff_dim, n_staff = materialize_counted(dims.load_professionals(T.staff(spark, tables_dir))[0])
    services, n_services = materialize_counted(
        dims.build_services(dims.screen_catalog(T.catalog_lines(spark, tables_dir)))
    )
    small = {"staff_professionals": n_staff <= MAX_BROADCAST_ROWS, "services": n_services <= MAX_BROADCAST_ROWS}
    exceptions, n_exceptions = materialize_counted(
        dims.load_commission_overrides(
            T.commission_overrides(spark, tables_dir),
            staff_dim,
            services,
            (small["staff_professionals"], small["services"]),
        )[0]
    )
    small["exceptions"] = n_exceptions <= MAX_BROADCAST_ROWS
    return WarehouseModel(typed, raw, staff_dim, services, exceptions, small)
