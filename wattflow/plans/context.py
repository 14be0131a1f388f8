"""The billing context: feed tables to monthly billing, as one lazy plan with written marts.

`BillingRun` builds each stage once per run.  The spine, the readings table,
the reading timeline and monthly billing are written to the session's work
folder and read back: they are the marts later steps share, and writing them
bounds the lineage a lost executor has to recompute.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_midnight_literal
from wattflow.operators import billing, contracts, periods, readings, tariffs
from wattflow.sources.storage import input_fingerprint, reusable_table, write_table
from wattflow.sources.tables import read_table, table_path


class BillingRun:
    """One billing run over a tables folder.

    `bound` closes the month grid of open contracts and `horizon` is the
    inclusive upper time bound of the run; both are civil days (yyyy-MM-dd)
    taken at Paris midnight.
    """

    def __init__(
        self, spark: SparkSession, tables_dir: str | None, bound: str, horizon: str | None = None,
        tables: dict[str, DataFrame] | None = None, pdl: str | None = None, rsc: str | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.tables = tables or {}
        self.pdl, self.rsc = pdl, rsc
        self.bound_text, self.horizon_text = bound, horizon or bound
        self.bound = civil_midnight_literal(bound)
        self.horizon = civil_midnight_literal(horizon or bound)

    def _mart(self, name: str, inputs: list[str], build, **write_args) -> DataFrame:
        """Write a mart once per session and input state; later runs reuse it."""
        if self.tables or self.tables_dir is None or self._scoped():
            return write_table(build(), self.spark, name, **write_args)
        paths = [table_path(self.tables_dir, t) for t in inputs]
        settings = tuple(
            self.spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")
        )
        key = (input_fingerprint(self.spark, paths), self.bound_text, self.horizon_text, settings)
        return reusable_table(self.spark, name, key, lambda: write_table(build(), self.spark, name, **write_args))

    def table(self, name: str) -> DataFrame:
        """A feed table: one given to the run, else read from the tables folder."""
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def events(self) -> DataFrame:
        return contracts.scope(self.table("contract_events"), pdl=self.pdl, rsc=self.rsc)

    def _scoped(self) -> bool:
        return self.pdl is not None or self.rsc is not None

    @cached_property
    def spine(self) -> DataFrame:
        return self._mart(
            "contract_spine", ["contract_events"], lambda: contracts.contract_spine(self.events, self.bound)
        )

    @cached_property
    def history(self) -> DataFrame:
        return contracts.change_points(self.spine, self.horizon)

    @cached_property
    def subscription_periods(self) -> DataFrame:
        return periods.subscription_periods(self.history)

    @cached_property
    def grid(self) -> DataFrame:
        return self.table("tariff_grid")

    @cached_property
    def fixed_charge(self) -> DataFrame:
        return tariffs.add_fixed_charge(self.subscription_periods, self.grid)

    def _periodic_readings(self) -> DataFrame:
        return contracts.scope(self.table("periodic_readings"), pdl=self.pdl)

    @cached_property
    def readings(self) -> DataFrame:
        """All readings, one row per reading id."""
        return self._mart(
            "readings",
            ["periodic_readings", "contract_events"],
            lambda: readings.canonical_readings(self._periodic_readings(), self.events),
        )

    @cached_property
    def bounding_readings(self) -> DataFrame:
        """The readings that can bound an energy period: event readings, and
        periodic ones of a month's first day.  The others are left out before
        the shuffle, so it carries about a thirtieth of the daily readings."""
        return self._mart(
            "bounding_readings",
            ["periodic_readings", "contract_events"],
            lambda: readings.canonical_readings(readings.on_month_start(self._periodic_readings()), self.events),
        )

    @cached_property
    def energy_flags(self) -> DataFrame:
        return readings.energy_event_flags(self.events)

    @cached_property
    def timeline(self) -> DataFrame:
        return self._mart(
            "reading_timeline",
            ["periodic_readings", "contract_events"],
            lambda: readings.reading_timeline(self.spine, self.bounding_readings, self.energy_flags),
        )

    @cached_property
    def energy_periods(self) -> DataFrame:
        return periods.energy_periods(self.timeline.where(F.col("date_releve") <= self.horizon))

    @cached_property
    def variable_charge(self) -> DataFrame:
        return tariffs.add_variable_charge(self.energy_periods, self.grid)

    @cached_property
    def monthly_subscriptions(self) -> DataFrame:
        return billing.monthly_subscriptions(self.fixed_charge)

    @cached_property
    def monthly_energy(self) -> DataFrame:
        return billing.monthly_energy(self.variable_charge)

    @cached_property
    def monthly(self) -> DataFrame:
        return self._mart(
            "monthly_billing",
            ["periodic_readings", "contract_events", "tariff_grid"],
            lambda: billing.monthly_billing(self.monthly_subscriptions, self.monthly_energy),
        )
