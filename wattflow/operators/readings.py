"""Meter readings: event readings, the canonical readings table, the reading timeline.

The periodic readings table is by far the largest input.  It is scanned with
pushed-down filters, shuffled once on the reading id (an md5, so no key is
hot even for a site holding a large share of the rows) to keep one row per
id.  Billing needs only the readings taken on the 1st of a civil month, and
cuts the table to these before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_date, civil_datetime_text
from wattflow.functions.codes import (
    REGISTERS,
    event_reading_nature,
    is_entry,
    is_exit,
    series_reading_nature,
    strip_ws,
)
from wattflow.functions.hashing import reading_id
from wattflow.operators.contracts import distinct_events

INDEXES = [f"index_{r}_kwh" for r in REGISTERS]

READING_COLUMNS = [
    "releve_id",
    "source",
    "pdl",
    "date_releve",
    "ordre_index",
    "nature_index",
    "occurrence_id",
    "rsc",
    "fta",
    "niveau_ouverture_services",
    "id_calendrier_distributeur",
    "evenement_declencheur",
    *INDEXES,
]


def _side(prefix: str, after: bool):
    fields = [
        F.lit(after).alias("ordre_index"),
        event_reading_nature(F.col(f"{prefix}nature_index")).alias("nature_index"),
        F.col(f"{prefix}id_calendrier_distributeur").alias("id_calendrier_distributeur"),
        *[F.col(f"{prefix}{c}").alias(c) for c in INDEXES],
    ]
    any_index = F.greatest(*[F.col(f"{prefix}{c}").isNotNull() for c in INDEXES])
    return F.when(any_index, F.struct(*fields))


def event_readings(events: DataFrame) -> DataFrame:
    """Each contract event as its before (false) and after (true) readings.

    Both sides are dated at the event and carry its pdl, rsc, option, service
    level and code; a side without any index is dropped.
    """
    ev = distinct_events(events)
    sides = F.filter(F.array(_side("avant_", False), _side("apres_", True)), lambda s: s.isNotNull())
    return ev.select(
        "occurrence_id",
        strip_ws("pdl").alias("pdl"),
        "rsc",
        F.col("date_evenement").alias("date_releve"),
        F.col("formule_tarifaire_acheminement").alias("fta"),
        "niveau_ouverture_services",
        "evenement_declencheur",
        F.explode(sides).alias("_s"),
    ).select(
        "occurrence_id",
        "_s.ordre_index",
        "pdl",
        "rsc",
        "date_releve",
        "fta",
        "niveau_ouverture_services",
        "evenement_declencheur",
        "_s.nature_index",
        "_s.id_calendrier_distributeur",
        *[f"_s.{c}" for c in INDEXES],
    )


def periodic_readings_usable(readings: DataFrame) -> DataFrame:
    """Periodic readings that can enter the readings table.

    Dated, in kWh, and for R151 on one of the three distributor calendars.
    """
    return readings.where(
        F.col("date_releve").isNotNull()
        & (F.col("unite") == "kWh")
        & ((F.col("flux") != "R151") | F.col("id_calendrier_distributeur").isin("DI000001", "DI000002", "DI000003"))
    )


def conform_periodic(readings: DataFrame) -> DataFrame:
    """R151 and R64 rows in the readings schema, with their reading id."""
    r = periodic_readings_usable(readings)
    source = F.concat(F.lit("flux_"), F.col("flux"))
    is_r151 = F.col("flux") == "R151"
    # R151 is dated at the civil midnight ending day J; the id uses day J.
    time_text = F.when(is_r151, F.date_sub(civil_date("date_releve"), 1).cast("string")).otherwise(
        civil_datetime_text("date_releve")
    )
    tag = F.when(F.col("flux") == "R64", F.col("type_releve")).otherwise(F.lit("false"))
    return r.select(
        reading_id(source, F.col("pdl"), time_text, tag).alias("releve_id"),
        source.alias("source"),
        "pdl",
        "date_releve",
        F.lit(False).alias("ordre_index"),
        F.when(is_r151, F.lit("réel")).otherwise(series_reading_nature("statut_releve")).alias("nature_index"),
        "occurrence_id",
        F.lit(None).cast("string").alias("rsc"),
        F.lit(None).cast("string").alias("fta"),
        F.lit(None).cast("string").alias("niveau_ouverture_services"),
        "id_calendrier_distributeur",
        F.lit(None).cast("string").alias("evenement_declencheur"),
        *INDEXES,
    )


def conform_events(event_rows: DataFrame) -> DataFrame:
    """Event readings in the readings schema, with their reading id."""
    source = F.lit("flux_C15")
    tag = F.when(F.col("ordre_index"), F.lit("true")).otherwise(F.lit("false"))
    return event_rows.select(
        reading_id(source, F.col("pdl"), civil_datetime_text("date_releve"), tag).alias("releve_id"),
        source.alias("source"),
        *[c for c in READING_COLUMNS if c not in ("releve_id", "source")],
    )


def canonical_readings(readings: DataFrame, events: DataFrame) -> DataFrame:
    """One readings table from daily, series and event readings, one row per id.

    Per reading id the greatest occurrence_id (string order) wins.  The rows
    are hash-partitioned on the id (a hash, so no key is hot) and the pick
    runs within each partition.
    """
    rows = conform_periodic(readings).unionByName(conform_events(event_readings(events)))
    rest = [c for c in READING_COLUMNS if c not in ("releve_id", "occurrence_id")]
    # Copies are a small share of the rows, so a map-side partial step would
    # sort nearly every row before the shuffle for little reduction: shuffle on
    # the id first, then pick within each partition.
    best = rows.repartition("releve_id").groupBy("releve_id").agg(F.max(F.struct("occurrence_id", *rest)).alias("_r"))
    return best.select("releve_id", *[F.col(f"_r.{c}").alias(c) for c in READING_COLUMNS if c != "releve_id"])


def energy_event_flags(events: DataFrame) -> DataFrame:
    """Mark contract events that bound an energy period.

    Entries and exits; a calendar or index that differs between the before and
    after sides (both known); or an option that differs from the contract's
    previous event (both known).
    """
    ev = distinct_events(events.where(F.col("rsc").isNotNull()))
    w = Window.partitionBy("rsc").orderBy("date_evenement", "occurrence_id")
    fta = F.col("formule_tarifaire_acheminement")
    prev_fta = F.lag(fta).over(w)

    def differs(a, b):
        return a.isNotNull() & b.isNotNull() & (a != b)

    index_change = F.greatest(*[differs(F.col(f"avant_{c}"), F.col(f"apres_{c}")) for c in INDEXES])
    flag = (
        is_entry("evenement_declencheur")
        | is_exit("evenement_declencheur")
        | differs(F.col("avant_id_calendrier_distributeur"), F.col("apres_id_calendrier_distributeur"))
        | index_change
        | differs(fta, prev_fta)
    )
    return ev.select(
        "occurrence_id", "rsc", "date_evenement", "evenement_declencheur", F.coalesce(flag, F.lit(False)).alias("impacte_energie")
    )


def on_month_start(readings: DataFrame) -> DataFrame:
    """Readings whose civil day is the 1st of a month.

    All rows of one reading id share their civil day, so this may come before
    or after the pick of one row per id.
    """
    return readings.where(F.dayofmonth(civil_date("date_releve")) == 1)


#: What the timeline carries for the trace of readings beside each bill.
TRACE_COLUMNS = ["evenement_declencheur", "id_calendrier_distributeur"]
SOURCE_PRIORITY = {"flux_C15": 0, "flux_R64": 1, "flux_R151": 2}


def reading_timeline(spine: DataFrame, readings: DataFrame, flags: DataFrame) -> DataFrame:
    """Per contract, the readings that bound energy periods.

    (a) Event readings of energy-bounding events that sit on the spine, and
    (b) one reading per month boundary: a daily or series reading of the point
    on that civil day, dated at the boundary, or a row marked
    `releve_manquant` when none exists.  One row per (rsc, date_releve,
    ordre_index), preferring C15, then R64, then R151, then missing.

    Events are matched by contract and instant, so that it does not matter
    which delivery of an event was kept; points are matched without the white
    space around their number.
    """
    bounding = flags.where("impacte_energie").select("rsc", F.col("date_evenement").alias("date_releve"))
    events_on_spine = spine.where(~F.col("is_boundary")).select(
        "rsc", F.col("date_evenement").alias("date_releve")
    ).distinct()
    c15 = (
        readings.where(F.col("source") == "flux_C15")
        .join(bounding, ["rsc", "date_releve"], "left_semi")
        .join(events_on_spine, ["rsc", "date_releve"], "left_semi")
        .select(
            "rsc", "pdl", "date_releve", "ordre_index", "source", "releve_id", "nature_index", "fta",
            "niveau_ouverture_services", F.lit(None).cast("boolean").alias("releve_manquant"), *INDEXES, *TRACE_COLUMNS,
        )
    )
    boundaries = spine.where(F.col("is_boundary")).select(
        "rsc",
        "pdl",
        F.col("date_evenement").alias("date_releve"),
        F.col("formule_tarifaire_acheminement").alias("fta"),
        "niveau_ouverture_services",
        strip_ws("pdl").alias("_point"),
        civil_date("date_evenement").alias("_day"),
    )
    first_of_month = (
        on_month_start(readings.where(F.col("source").isin("flux_R64", "flux_R151")))
        .select(strip_ws("pdl").alias("_point"), civil_date("date_releve").alias("_day"), "source", "releve_id", "nature_index", *INDEXES, *TRACE_COLUMNS)
    )
    matched = boundaries.join(first_of_month, ["_point", "_day"], "left").select(
        "rsc",
        "pdl",
        "date_releve",
        F.lit(False).alias("ordre_index"),
        "source",
        "releve_id",
        "nature_index",
        "fta",
        "niveau_ouverture_services",
        F.col("source").isNull().alias("releve_manquant"),
        *INDEXES,
        *TRACE_COLUMNS,
    )
    rows = c15.unionByName(matched)
    prio_map = F.create_map(*[F.lit(x) for kv in SOURCE_PRIORITY.items() for x in kv])
    prio = F.coalesce(F.try_element_at(prio_map, F.col("source")), F.lit(3))
    rest = ["pdl", "source", "nature_index", "fta", "niveau_ouverture_services", "releve_manquant", *INDEXES, *TRACE_COLUMNS]
    best = rows.groupBy("rsc", "date_releve", "ordre_index").agg(
        F.min(F.struct(prio.alias("_p"), F.col("releve_id"), *rest)).alias("_r")
    )
    return best.select(
        "rsc",
        F.col("_r.pdl").alias("pdl"),
        "date_releve",
        "ordre_index",
        F.col("_r.source").alias("source"),
        F.col("_r.releve_id").alias("releve_id"),
        F.col("_r.nature_index").alias("nature_index"),
        F.col("_r.fta").alias("fta"),
        F.col("_r.niveau_ouverture_services").alias("niveau_ouverture_services"),
        F.col("_r.releve_manquant").alias("releve_manquant"),
        *[F.col(f"_r.{c}").alias(c) for c in [*INDEXES, *TRACE_COLUMNS]],
    )
