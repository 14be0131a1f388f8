"""Runnable jobs: each takes (spark, tables_dir) and returns the result DataFrame.

A job reads the feed tables of `tables_dir` (one `<table>.parquet` each), runs
one operator chain at full scale and returns a lazy DataFrame; only the marts
a job must write (spine, readings, timeline, monthly billing) trigger work
before the caller collects.  Parameters have defaults suited to a run after
the end of 2025; pass others as keyword arguments.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_date, civil_midnight_literal
from wattflow.operators import audit, billing, contracts, controls, erp, export, large_sites, portfolio, readings, studies, tariffs, taxes
from wattflow.plans.context import BillingRun
from wattflow.plans.feed_store import FeedStore
from wattflow.plans.rebuild import rebuild_from_documents
from wattflow.sources import archives as arc
from wattflow.sources import documents
from wattflow.sources.storage import new_table_path, write_table
from wattflow.sources.tables import read_table

BOUND = "2026-01-01"
HORIZON = "2026-01-01"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


SPINE_COLUMNS = [
    "rsc", "pdl", "date_evenement", "source", "type_fait", "evenement_declencheur", "type_evenement",
    "etat_contractuel", "puissance_souscrite_kva", "formule_tarifaire_acheminement", "niveau_ouverture_services",
    "type_compteur", "num_compteur",
]


def contract_spine(spark: SparkSession, tables_dir: str, bound: str = BOUND) -> DataFrame:
    """Contract spine: events plus civil month starts, situation forward-filled (written)."""
    return BillingRun(spark, tables_dir, bound).spine.select(*SPINE_COLUMNS)


def change_points(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Spine rows up to the horizon with previous power and option and the change flag."""
    return BillingRun(spark, tables_dir, bound, horizon).history.select(
        "rsc", "pdl", "date_evenement", "evenement_declencheur", "puissance_souscrite_kva",
        "formule_tarifaire_acheminement", "avant_puissance_souscrite", "avant_fta", "impacte_abonnement",
        "resume_modification",
    )


def subscription_periods(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Subscription periods between consecutive impacting spine rows."""
    return BillingRun(spark, tables_dir, bound, horizon).subscription_periods


def fixed_network_charge(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Subscription periods priced with the fixed network charge."""
    return BillingRun(spark, tables_dir, bound, horizon).fixed_charge


def monthly_subscriptions(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Fixed charge, days, mean power and power memo per contract and month."""
    return BillingRun(spark, tables_dir, bound, horizon).monthly_subscriptions


def event_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract events unpivoted into before and after readings."""
    return readings.event_readings(read_table(spark, tables_dir, "contract_events"))


def canonical_readings(spark: SparkSession, tables_dir: str, bound: str = BOUND) -> DataFrame:
    """The readings table: daily, series and event readings, one row per reading id (written)."""
    return BillingRun(spark, tables_dir, bound).readings.select(*readings.READING_COLUMNS)


def energy_event_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract events marked when they bound an energy period."""
    return readings.energy_event_flags(read_table(spark, tables_dir, "contract_events"))


def reading_timeline(spark: SparkSession, tables_dir: str, bound: str = BOUND) -> DataFrame:
    """Per contract, event readings and month-start readings, missing ones marked (written)."""
    return BillingRun(spark, tables_dir, bound).timeline.drop(*readings.TRACE_COLUMNS)


def energy_periods(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Energy per register between consecutive timeline readings."""
    return BillingRun(spark, tables_dir, bound, horizon).energy_periods


def variable_network_charge(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Energy periods priced with the variable network charge."""
    return BillingRun(spark, tables_dir, bound, horizon).variable_charge.select(
        "rsc", "pdl", "debut", "fin", "mois_annee", "fta", "qualite", "turpe_variable_eur"
    )


def explain_variable_charge(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Energy, rate and share of every register in each period's variable network charge."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    return tariffs.explain_variable_charge(run.energy_periods, run.grid)


def monthly_energy(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Energy, variable charge and worst quality per contract and month."""
    return BillingRun(spark, tables_dir, bound, horizon).monthly_energy


def monthly_billing(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Monthly billing periods: subscription and energy months merged (written)."""
    return BillingRun(spark, tables_dir, bound, horizon).monthly


def billing_month(
    spark: SparkSession, tables_dir: str, month: str | None = None, rsc: str | None = None,
    bound: str = BOUND, horizon: str = HORIZON,
) -> DataFrame:
    """Monthly billing rows of one civil month, by default the latest present."""
    return billing.billing_month(BillingRun(spark, tables_dir, bound, horizon).monthly, month, rsc)


# Controls before billing ------------------------------------------------------


def flag_implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings that fall, or rise faster than the subscribed power allows."""
    return controls.flag_implausible_readings(_t(spark, tables_dir, "periodic_readings"), _t(spark, tables_dir, "contract_events"))


def check_billing_rules(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Rules that readings and monthly billing periods break."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    return controls.check_billing_rules(run.readings, run.monthly)


def settle_flat_payments(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Metered minus invoiced energy of flat-payment contracts."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    return controls.settle_flat_payments(run.table("erp_orders"), run.table("erp_invoice_lines"), run.monthly)


def control_network_invoices(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Computed against invoiced network charge per contract and month."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    return controls.control_network_invoices(run.monthly, run.table("network_invoice_lines"))


def find_unbilled_months(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Supplied months that were never invoiced to the customer."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    return controls.find_unbilled_months(run.monthly, run.table("erp_orders"), run.table("erp_invoice_lines"))


def communication_anomalies(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Contract months whose meter communication and billing do not fit."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    return controls.communication_anomalies(run.monthly, run.table("erp_orders"))


# Taxes ---------------------------------------------------------------------

QUARTER = "2025-T1"
CAMPAIGN_MONTH = "2025-12"
AS_OF = "2025-12-31"


def monthly_cta(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """CTA per contract and month, with the point's order name."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    df = taxes.monthly_cta(run.monthly, run.table("tax_rates"), run.table("erp_orders"))
    return df.select("rsc", "pdl", "mois_annee", "trimestre", "order_name", "turpe_fixe_eur", "taux_cta_pct", "cta_eur")


def monthly_excise(spark: SparkSession, tables_dir: str, quarter: str | None = QUARTER) -> DataFrame:
    """Excise per point and consumption month of one quarter (all quarters with None)."""
    return taxes.monthly_excise(
        _t(spark, tables_dir, "erp_invoice_lines"), _t(spark, tables_dir, "erp_orders"),
        _t(spark, tables_dir, "tax_rates"), quarter,
    )


def excise_report(spark: SparkSession, tables_dir: str, quarter: str = QUARTER) -> DataFrame:
    """Quarterly excise totals per rate."""
    return taxes.excise_by_rate(monthly_excise(spark, tables_dir, quarter), quarter)


def cta_by_point(spark: SparkSession, tables_dir: str, quarter: str = QUARTER, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Quarterly CTA per point with the distinct rates applied."""
    return taxes.cta_by_point(monthly_cta(spark, tables_dir, bound, horizon), quarter)


def network_cost_totals(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Portfolio totals per month of fixed, variable and CTA amounts."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    return taxes.network_cost_totals(run.monthly, run.table("tax_rates"))


def rate_status(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Latest rate version per tax on a date and whether it is stale."""
    return taxes.rate_status(spark, _t(spark, tables_dir, "tax_rates"), _t(spark, tables_dir, "tariff_grid"), as_of)


# ERP reconciliation ----------------------------------------------------------


def month_invoice_lines(spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH) -> DataFrame:
    """Invoice lines of a campaign month, from confirmed orders."""
    return erp.month_invoice_lines(_t(spark, tables_dir, "erp_orders"), _t(spark, tables_dir, "erp_invoice_lines"), month)


def _reconciled(spark, tables_dir, month, bound, horizon, strict):
    run = BillingRun(spark, tables_dir, bound, horizon)
    lines = erp.month_invoice_lines(run.table("erp_orders"), run.table("erp_invoice_lines"), month)
    return erp.reconcile_invoice_lines(lines, run.monthly, run.spine, month, strict=strict), run


def reconcile_invoice_lines(
    spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON,
    strict: bool = False,
) -> DataFrame:
    """Invoice lines of a month matched to metered quantities, drafts flagged.

    Registered lenient: the supplied ERP export has confirmed orders without a
    contract reference in every month, and those lines stay unmatched.
    """
    df, _ = _reconciled(spark, tables_dir, month, bound, horizon, strict)
    return df.select(
        "order_id", "line_id", "rsc", "pdl", "categorie_produit", "quantity", "x_lisse", "est_brouillon", "qualite",
        "num_compteur", "quantite_reseau", "a_facturer", "a_supprimer",
    )


def billing_summary(spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """One-row summary of a month's reconciliation."""
    df, _ = _reconciled(spark, tables_dir, month, bound, horizon, False)
    return erp.billing_summary(df)


def quantity_updates(spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Quantities to write back to metered, non-flat-payment invoice lines."""
    df, _ = _reconciled(spark, tables_dir, month, bound, horizon, False)
    return erp.quantity_updates(df)


def moved_points(spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Reconciled lines of points with more than one contract in the month."""
    df, _ = _reconciled(spark, tables_dir, month, bound, horizon, False)
    return erp.moved_points(df).select("order_id", "line_id", "pdl", "rsc", "categorie_produit")


def premature_drafts(spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Draft lines without a billing period whose contract starts after the month."""
    df, run = _reconciled(spark, tables_dir, month, bound, horizon, False)
    return erp.premature_drafts(df, run.events, month).select("order_id", "line_id", "rsc", "premier_evenement")


def order_statuses(spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Per order, draft or up to date, with a seeded audit sample."""
    df, _ = _reconciled(spark, tables_dir, month, bound, horizon, False)
    return erp.order_statuses(df)


def invoice_headers(spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Distinct invoice header per invoice and contract."""
    df, _ = _reconciled(spark, tables_dir, month, bound, horizon, False)
    return erp.invoice_headers(df)


def prebilling_checks(spark: SparkSession, tables_dir: str, today: str = "2026-01-02") -> DataFrame:
    """Six pre-billing checks on confirmed orders with a point."""
    return erp.prebilling_checks(_t(spark, tables_dir, "erp_orders"), _t(spark, tables_dir, "erp_invoice_lines"), today)


# Portfolio -------------------------------------------------------------------


def billed_energy_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One billed-energy row per point and period."""
    return portfolio.billed_energy_periods(_t(spark, tables_dir, "billed_energy"))


def annual_estimate(spark: SparkSession, tables_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Annual and monthly consumption estimate per point."""
    return portfolio.annual_estimate(billed_energy_periods(spark, tables_dir), as_of)


def presence_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract, civil day of its first event and of its first exit."""
    return contracts.presence_spans(_t(spark, tables_dir, "contract_events"))


def active_points(spark: SparkSession, tables_dir: str, day: str = "2025-06-30") -> DataFrame:
    """Points with a contract in force on a civil day."""
    return contracts.active_points(presence_spans(spark, tables_dir), F.to_date(F.lit(day)))


def contract_exits(spark: SparkSession, tables_dir: str, rsc: list[str] | None = None) -> DataFrame:
    """Earliest exit of requested contracts; by default every contract of the events."""
    events = _t(spark, tables_dir, "contract_events")
    if rsc is None:
        wanted = events.where(F.col("rsc").isNotNull()).select("rsc")
    else:
        wanted = spark.createDataFrame([(r,) for r in rsc], "rsc string")
    return contracts.contract_exits(events, wanted)


def open_cases(
    spark: SparkSession, tables_dir: str, now: str = "2026-01-01T00:00:00+01:00", exclude: list[str] | None = None,
    origine: str | None = None,
) -> DataFrame:
    """Open service cases with their highest milestone and age."""
    return portfolio.open_cases(_t(spark, tables_dir, "case_milestones"), F.to_timestamp(F.lit(now)), exclude, origine)


def one_off_services(spark: SparkSession, tables_dir: str, rsc: str | None = None) -> DataFrame:
    """One-off service invoice lines with a content reference."""
    return portfolio.one_off_services(_t(spark, tables_dir, "network_invoice_lines"), rsc)


def audit_contract_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract-event anomalies."""
    return audit.audit_contract_events(_t(spark, tables_dir, "contract_events"))


def resolve_contracts(spark: SparkSession, tables_dir: str, case_ids: list[str] | None = None) -> DataFrame:
    """Case ids to contracts; by default every case id known to events or cases."""
    events, cases = _t(spark, tables_dir, "contract_events"), _t(spark, tables_dir, "case_milestones")
    if case_ids is None:
        ids = portfolio.distinct_case_ids(events, cases)
    else:
        ids = spark.createDataFrame([(i,) for i in case_ids], "id_affaire string")
    return portfolio.resolve_contracts(ids, events, cases)


def nearest_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the contract whose first event is nearest the order date."""
    return portfolio.nearest_contract(_t(spark, tables_dir, "erp_orders"), _t(spark, tables_dir, "contract_events"))


def assign_active_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each order the single non-terminated contract of its point."""
    return portfolio.assign_active_contract(_t(spark, tables_dir, "erp_orders"), _t(spark, tables_dir, "contract_events"))


READING_SELECT_COLUMNS = ["occurrence_id", "file_name", "flux", "pdl", "date_releve", *[f"index_{r}_kwh" for r in ("base", "hp", "hc", "hph", "hch", "hpb", "hcb")]]


def select_readings(
    spark: SparkSession, tables_dir: str, pdls: list[str] | None = None, flux: str = "R151",
    start: str = "2024-01-01", end: str = "2025-12-31",
) -> DataFrame:
    """Readings of chosen points (all by default) and feed between two civil dates."""
    df = portfolio.select_readings(_t(spark, tables_dir, "periodic_readings"), pdls or [], flux, start, end)
    return df.select(*READING_SELECT_COLUMNS)


def page_readings(spark: SparkSession, tables_dir: str, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of periodic readings in a fixed order."""
    df = portfolio.page_readings(_t(spark, tables_dir, "periodic_readings"), offset, limit)
    return df.select("rang", "occurrence_id", "pdl", "date_releve", "flux", "index_base_kwh", "index_hp_kwh", "index_hc_kwh")


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and latest business date per feed table."""
    return portfolio.feed_freshness({n: _t(spark, tables_dir, n) for n in portfolio.FRESHNESS})


def contract_entries_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract events that open or close a tenure."""
    return contracts.contract_entries_exits(_t(spark, tables_dir, "contract_events")).select(
        "occurrence_id", "pdl", "rsc", "date_evenement", "evenement_declencheur", "mouvement"
    )


def validate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violation counts per feed table."""
    return audit.validate_feed_rows({n: _t(spark, tables_dir, n) for n in audit.feed_rules()})


# Archives ------------------------------------------------------------------


def audit_archive_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, unverifiable tails and unrecognised names in archive numbering."""
    return audit.audit_archive_sequences(_t(spark, tables_dir, "feed_archives"))


def audit_archive_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-part deliveries with missing parts."""
    return audit.audit_archive_completeness(_t(spark, tables_dir, "feed_archives"))


def check_archives_before_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives failing the pre-relay checks."""
    return audit.check_archives_before_relay(_t(spark, tables_dir, "feed_archives"))


# Studies -------------------------------------------------------------------

SEASONAL_WEIGHTS = [1.4, 1.3, 1.15, 0.95, 0.8, 0.7, 0.65, 0.65, 0.75, 0.95, 1.2, 1.4]


def service_level_cohort(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Present contracts by latest service level, meter type and category."""
    return studies.service_level_cohort(_t(spark, tables_dir, "contract_events"), as_of)


def service_level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service-level transition matrix."""
    return studies.service_level_transitions(_t(spark, tables_dir, "contract_events"))


def silent_fleet_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly moves into and out of the fleet of silent meters."""
    return studies.silent_fleet_movements(_t(spark, tables_dir, "contract_events"))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-reading cadence per point."""
    return studies.reading_gaps(_t(spark, tables_dir, "periodic_readings"))


def window_tiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How billed windows tile time per point."""
    return studies.window_tiling(billed_energy_periods(spark, tables_dir))


def compare_energy_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed energy against network invoice energy on identical bounds."""
    return studies.compare_energy_sources(billed_energy_periods(spark, tables_dir), _t(spark, tables_dir, "network_invoice_lines"))


def allocate_prorata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed energy spread over calendar months by days."""
    return studies.allocate_prorata(billed_energy_periods(spark, tables_dir))


def allocate_by_profile(spark: SparkSession, tables_dir: str, weights: list[float] | None = None) -> DataFrame:
    """Billed energy spread over months by a seasonal profile."""
    return studies.allocate_by_profile(billed_energy_periods(spark, tables_dir), weights or SEASONAL_WEIGHTS)


def allocate_by_portfolio_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed energy spread over months by the portfolio's measured seasonal shares, leaving each point out."""
    truth = measured_months(spark, tables_dir)
    windows = billed_energy_periods(spark, tables_dir)
    return studies.allocate_by_profile(windows, studies.portfolio_profile_weights(truth, windows))


def unsettled_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point and month, settled and unsettled days and energy."""
    return studies.unsettled_remainder(billed_energy_periods(spark, tables_dir))


def measured_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly consumption truth from daily indexes (the daily index is written once)."""
    index = write_table(studies.daily_index(_t(spark, tables_dir, "periodic_readings")), spark, "daily_index")
    return studies.measured_months(None, billed_energy_periods(spark, tables_dir), index=index)


def allocation_error(spark: SparkSession, tables_dir: str, by: str = "month", method: str = "prorata") -> DataFrame:
    """Error of an allocation (prorata or portfolio profile) against measured months."""
    estimates = allocate_prorata(spark, tables_dir) if method == "prorata" else allocate_by_portfolio_profile(spark, tables_dir)
    covered = studies.covered_months(billed_energy_periods(spark, tables_dir))
    return studies.allocation_error(estimates, measured_months(spark, tables_dir), covered, by)


# Documents -------------------------------------------------------------------

C15_FLAT_COLUMNS = [
    "occurrence_id", "file_name", "pdl", "rsc", "date_evenement", "evenement_declencheur",
    "formule_tarifaire_acheminement", "puissance_souscrite_kva", "niveau_ouverture_services",
    *[f"{s}index_{r}_kwh" for s in ("avant_", "apres_") for r in ("base", "hp", "hc", "hph", "hch", "hpb", "hcb")],
]


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.land_documents(_t(spark, tables_dir, "feed_documents"))


def land_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents, one per file name (written)."""
    return write_table(_landed(spark, tables_dir), spark, "landed_documents")


def _log_malformed(spark: SparkSession, landed: DataFrame, flux_type: str) -> int:
    bad = documents.parse_documents(landed, flux_type).where(~F.col("parse_ok")).count()
    if bad:
        logging.getLogger("wattflow").warning("%d malformed %s documents skipped", bad, flux_type)
    return bad


def flatten_c15_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract events flattened from landed C15 documents (written; malformed counted)."""
    landed = land_documents(spark, tables_dir)
    _log_malformed(spark, landed, "flux_C15")
    return write_table(documents.flatten_c15(landed), spark, "flux_c15").select(*C15_FLAT_COLUMNS)


def flatten_r151_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings flattened from landed R151 documents."""
    landed = _landed(spark, tables_dir)
    return documents.flatten_r151(landed)


def flatten_r64_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index series flattened from landed R64 JSON documents, latest delivery winning."""
    return documents.flatten_r64(_landed(spark, tables_dir))


def flatten_case_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case milestones flattened from landed X12 documents, latest snapshot winning."""
    return documents.flatten_cases(_landed(spark, tables_dir), "flux_X12")


def parse_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed type: landed documents, parsed and malformed."""
    return documents.parse_report(_landed(spark, tables_dir))


# Exports and composed views ------------------------------------------------


def price_energy_lines(spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON) -> DataFrame:
    """Every energy period priced as a caller line: an amount or an error, each line once."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    return tariffs.price_energy_lines(run.energy_periods, run.grid).select(
        "rsc", "pdl", "debut", "fin", "fta", "energie_base_kwh", "energie_hp_kwh", "energie_hc_kwh",
        "turpe_variable_eur", "erreur",
    )


def point_timeline(
    spark: SparkSession, tables_dir: str, pdl: str | None = None, rsc: str | None = None,
    bound: str = BOUND, horizon: str = HORIZON,
) -> DataFrame:
    """Events, identified readings and energy periods per contract in date order (all points by default)."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    events, timeline, energy = run.events, run.timeline, run.energy_periods
    if pdl is not None:
        events, timeline, energy = (d.where(F.col("pdl") == pdl) for d in (events, timeline, energy))
    if rsc is not None:
        events, timeline, energy = (d.where(F.col("rsc") == rsc) for d in (events, timeline, energy))
    return export.point_timeline(events, timeline, energy)


def billing_periods_export(
    spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, rsc: str | None = None,
    bound: str = BOUND, horizon: str = HORIZON,
) -> DataFrame:
    """One month of billing periods with taxes, reading trace and hash, validated and written as JSON lines."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    out = export.billing_export(run.monthly, run.timeline, run.table("tax_rates"), month, rsc)
    out = write_table(out, spark, "billing_export")
    export.write_json_lines(out, new_table_path(spark, "billing_export_jsonl"), export.export_violations(out))
    return out


def campaign_documents(
    spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON,
) -> DataFrame:
    """The month's six campaign tables, written; returns one row per table with its path and row count."""
    run = BillingRun(spark, tables_dir, bound, horizon)
    f15 = run.table("network_invoice_lines").where(F.date_format("date_facture", "yyyy-MM") == month)
    month_start, month_end = F.to_date(F.lit(month + "-01")), F.add_months(F.to_date(F.lit(month + "-01")), 1)
    in_month = (civil_date("date_evenement") >= month_start) & (civil_date("date_evenement") < month_end)
    c15 = run.events.where(in_month)
    lines = erp.month_invoice_lines(run.table("erp_orders"), run.table("erp_invoice_lines"), month)
    tables = {
        "f15": f15,
        "prestations": portfolio.one_off_services(f15),
        "c15": c15,
        "sorties": contracts.contract_entries_exits(c15).where(F.col("mouvement") == "sortie"),
        "rapprochement": erp.reconcile_invoice_lines(lines, run.monthly, run.spine, month, strict=False),
        "changements_puissance": run.monthly.where((F.col("mois_annee") == month) & (F.col("memo_puissance") != "")),
    }
    rows = []
    for name, df in tables.items():
        path = new_table_path(spark, f"campaign_{name}")
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, path string, nb_lignes long")


# Relay journal on the archive listing -------------------------------------------


def seed_relay_journal(spark: SparkSession, tables_dir: str, before: str = "2025-01-01") -> DataFrame:
    """Journal after seeding: archives modified before the date marked 'amorce', the rest 'vu' (written)."""
    listing = _t(spark, tables_dir, "feed_archives")
    journal = arc.empty_journal(spark)
    at = F.current_timestamp()
    seeded = arc.seed_journal(listing, journal, civil_midnight_literal(before), at)
    seen = arc.mark_seen(listing, journal.unionByName(seeded), at)
    return write_table(seeded.unionByName(seen), spark, "relay_journal")


def unrelayed_archives(
    spark: SparkSession, tables_dir: str, feeds: list[str] | None = None, before: str = "2025-01-01",
) -> DataFrame:
    """Listed archives of the chosen feeds (all by default) not delivered or seeded in the journal."""
    listing = _t(spark, tables_dir, "feed_archives")
    journal = seed_relay_journal(spark, tables_dir, before)
    chosen = feeds or sorted(arc.FEED_GLOBS) + ["X13"]
    return arc.unrelayed_archives(listing, journal, chosen).select("zip_name", "flux", "modification_date")


def rebuild_feed_tables(spark: SparkSession, tables_dir: str, bound: str = BOUND) -> DataFrame:
    """Rebuild feed tables and marts from the landed documents; one row per written table."""
    docs = _t(spark, tables_dir, "feed_documents").unionByName(_t(spark, tables_dir, "other_documents"))
    return rebuild_from_documents(spark, docs, bound)


def large_site_network_charge(spark: SparkSession, tables_dir: str, bound: str = BOUND) -> DataFrame:
    """Monthly fixed network charge of large sites; situations with falling powers are set aside in a table of their own."""
    landed = documents.land_documents(_t(spark, tables_dir, "other_documents").where("flux_type = 'flux_C12'"))
    situations = write_table(large_sites.contract_situations(landed, bound), spark, "large_site_situations")
    aside = write_table(situations.where("puissances_decroissantes"), spark, "large_sites_set_aside").count()
    if aside:
        logging.getLogger("wattflow").warning("%d situations with falling powers set aside", aside)
    return large_sites.large_site_charges(situations, _t(spark, tables_dir, "tariff_grid"))


def archives_to_billing(
    spark: SparkSession, tables_dir: str, bound: str = BOUND, horizon: str = HORIZON, store: str | None = None,
) -> DataFrame:
    """Monthly billing of every contract found in encrypted feed archives.

    `store` is the folder that remembers what has landed; by default a new one.
    """
    run = FeedStore(spark, store or new_table_path(spark, "feed-store"))
    keys = arc.hex_keyring(_t(spark, tables_dir, "archive_keys"))
    landed = run.land(_t(spark, tables_dir, "archive_files"), keys)
    for feed in run.report().collect():
        logging.getLogger("wattflow").info("feed delivered: %s", feed.asDict())
    logging.getLogger("wattflow").info("%d archives landed", landed)
    return run.bill(_t(spark, tables_dir, "tariff_grid"), bound, horizon)


def billing_report(
    spark: SparkSession, tables_dir: str, month: str = CAMPAIGN_MONTH, bound: str = BOUND, horizon: str = HORIZON,
) -> DataFrame:
    """A month's billing report written as three tables: summary, reconciled lines, lines with a power memo."""
    df, run = _reconciled(spark, tables_dir, month, bound, horizon, False)
    memo = run.monthly.where((F.col("mois_annee") == month) & (F.col("memo_puissance") != "")).select(
        "rsc", "memo_puissance"
    )
    tables = {
        "synthese": erp.billing_summary(df),
        "lignes": billing.with_period_labels(df),
        "lignes_memo_puissance": df.join(memo, "rsc", "inner"),
    }
    rows = []
    for name, t in tables.items():
        path = new_table_path(spark, f"billing_report_{name}")
        t.write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, path string, nb_lignes long")
