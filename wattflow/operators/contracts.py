"""Contract history: spine, change points and tenure spans.

Everything here is partitioned by contract (`rsc`).  A contract has tens of
events over its life, so per-contract windows never hold a large group; the
events are hash-partitioned on `rsc` once and every window reuses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_date, civil_midnight
from wattflow.functions.codes import ENTRY_CODES, EXIT_CODES, SITUATION_COLUMNS, is_entry, is_exit

SPINE_ORDER = ["date_evenement", "is_boundary", "occurrence_id"]


def distinct_events(events: DataFrame) -> DataFrame:
    """Contract events with exact copies removed (copies share occurrence_id)."""
    return events.dropDuplicates(["occurrence_id"])


def latest_event_per_instant(events: DataFrame) -> DataFrame:
    """One event per (rsc, date_evenement, evenement_declencheur).

    The latest delivery wins (modification_date, then occurrence_id), which
    absorbs events redelivered in later files.
    """
    key = ["rsc", "date_evenement", "evenement_declencheur"]
    w = Window.partitionBy(*key).orderBy(F.col("modification_date").desc(), F.col("occurrence_id").desc())
    return events.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def contract_spine(events: DataFrame, bound) -> DataFrame:
    """Per contract, its events plus a row on each civil month start of the tenure.

    Events are C15 events with an rsc, one per (rsc, instant, code); boundary
    rows carry `type_fait = 'facturation'`.  The eleven situation columns are
    forward-filled in spine order (instant, events before boundaries, then
    occurrence_id).  Extra columns `occurrence_id` and `is_boundary` keep that
    order available to later windows.

    The events are hash-partitioned on rsc once.  Month boundaries are
    generated inside that partitioning (attached to each contract's first event
    and exploded), so the whole spine, forward fill included, needs no other
    shuffle.
    """
    ev = latest_event_per_instant(events.where(F.col("rsc").isNotNull()).repartition("rsc"))
    whole = Window.partitionBy("rsc")
    ev = ev.select(
        "*",
        F.min(F.when(is_entry("evenement_declencheur"), F.col("date_evenement"))).over(whole).alias("_first_entry"),
        F.max(F.when(is_exit("evenement_declencheur"), F.col("date_evenement"))).over(whole).alias("_last_exit"),
        F.min("pdl").over(whole).alias("_pdl"),
        F.row_number().over(Window.partitionBy("rsc").orderBy("date_evenement", "occurrence_id")).alias("_rn"),
    )
    first = F.add_months(F.trunc(civil_date("_first_entry"), "month"), 1)
    last = F.trunc(civil_date(F.coalesce(F.col("_last_exit"), bound)), "month")
    months = F.when(
        (F.col("_rn") == 1) & F.col("_first_entry").isNotNull() & (first <= last),
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))

    types = dict(ev.dtypes)

    def row(pdl, when, source, fait, code, kind, occurrence, boundary, situation):
        return F.struct(
            pdl.alias("pdl"), when.alias("date_evenement"), F.lit(source).alias("source"), F.lit(fait).alias("type_fait"),
            code.alias("evenement_declencheur"), kind.alias("type_evenement"), occurrence.alias("occurrence_id"),
            F.lit(boundary).alias("is_boundary"),
            *[(F.col(c) if situation else F.lit(None).cast(types[c])).alias(c) for c in SITUATION_COLUMNS],
        )

    fact = row(F.col("pdl"), F.col("date_evenement"), "flux_C15", "evenement", F.col("evenement_declencheur"),
               F.col("type_evenement"), F.col("occurrence_id"), False, True)
    bounds = F.transform(months, lambda m: row(
        F.col("_pdl"), civil_midnight(m), "synthese_mensuelle", "facturation", F.lit("FACTURATION"),
        F.lit("artificiel"), F.lit(None).cast("string"), True, False,
    ))
    rows = ev.select("rsc", F.explode(F.concat(F.array(fact), bounds)).alias("_r")).select("rsc", "_r.*")
    w = Window.partitionBy("rsc").orderBy(*SPINE_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        *[c for c in rows.columns if c not in SITUATION_COLUMNS],
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in SITUATION_COLUMNS],
    )


def _changed(now: Column, before: Column) -> Column:
    return now.isNotNull() & before.isNotNull() & (now != before)


def change_points(spine: DataFrame, horizon) -> DataFrame:
    """Spine rows up to `horizon` with the previous power and option.

    `impacte_abonnement` marks rows that open a subscription period: a power or
    option change between two known values, an entry, an exit or a month
    boundary.  `resume_modification` reads 'P: 6.0 → 9.0, FTA: A → B'.
    """
    w = Window.partitionBy("rsc").orderBy(*SPINE_ORDER)
    p = F.col("puissance_souscrite_kva")
    fta = F.col("formule_tarifaire_acheminement")
    df = spine.where(F.col("date_evenement") <= horizon).select(
        "*",
        F.lag(p).over(w).alias("avant_puissance_souscrite"),
        F.lag(fta).over(w).alias("avant_fta"),
    )
    p_changed = _changed(p, F.col("avant_puissance_souscrite"))
    fta_changed = _changed(fta, F.col("avant_fta"))
    impact = (
        p_changed
        | fta_changed
        | is_entry("evenement_declencheur")
        | is_exit("evenement_declencheur")
        | F.col("is_boundary")
    )
    summary = F.concat_ws(
        ", ",
        F.when(p_changed, F.format_string("P: %s → %s", F.col("avant_puissance_souscrite").cast("string"), p.cast("string"))),
        F.when(fta_changed, F.format_string("FTA: %s → %s", F.col("avant_fta"), fta)),
    )
    return df.withColumn("impacte_abonnement", F.coalesce(impact, F.lit(False))).withColumn(
        "resume_modification", summary
    )


def presence_spans(events: DataFrame) -> DataFrame:
    """Per contract, civil day of its first event and of its first exit."""
    ev = events.where(F.col("rsc").isNotNull())
    return ev.groupBy("rsc").agg(
        F.min("pdl").alias("pdl"),
        civil_date(F.min("date_evenement")).alias("debut"),
        civil_date(F.min(F.when(is_exit("evenement_declencheur"), F.col("date_evenement")))).alias("fin"),
    )


def active_points(spans: DataFrame, day) -> DataFrame:
    """Distinct points with a span in force on civil `day` (DATE Column)."""
    in_force = (F.col("debut") <= day) & (F.col("fin").isNull() | (day < F.col("fin")))
    return spans.where(in_force).select("pdl").distinct()


def contract_entries_exits(events: DataFrame) -> DataFrame:
    """Events that open ('entree') or close ('sortie') a tenure."""
    ev = distinct_events(events)
    code = F.col("evenement_declencheur")
    return ev.where(code.isin(*ENTRY_CODES, *EXIT_CODES)).withColumn(
        "mouvement", F.when(code.isin(*ENTRY_CODES), F.lit("entree")).otherwise(F.lit("sortie"))
    )


def contract_exits(events: DataFrame, rsc_list: DataFrame) -> DataFrame:
    """Earliest exit code and civil day of each requested contract.

    `rsc_list` is a one-column DataFrame `rsc`; it is semi-joined, so it may be
    as large as the portfolio.  Ties on the instant go to the smallest code.
    """
    exits = events.where(is_exit("evenement_declencheur")).join(rsc_list.select("rsc").distinct(), "rsc", "left_semi")
    first = exits.groupBy("rsc").agg(
        F.min(F.struct("date_evenement", "evenement_declencheur")).alias("_e")
    )
    return first.select(
        "rsc",
        F.col("_e.evenement_declencheur").alias("evenement_declencheur"),
        civil_date(F.col("_e.date_evenement")).alias("date_sortie"),
    )


def scope(df: DataFrame, horizon=None, pdl: str | None = None, rsc: str | None = None, time_col: str = "date_evenement") -> DataFrame:
    """Rows up to `horizon` (inclusive), optionally of one point or one contract.

    Applied to the inputs before any window, so the filters reach the scan and
    a scoped run equals the full run restricted to that point or contract.
    """
    out = df
    if horizon is not None:
        out = out.where(F.col(time_col) <= horizon)
    if pdl is not None:
        out = out.where(F.col("pdl") == pdl)
    if rsc is not None:
        out = out.where(F.col("rsc") == rsc)
    return out
