"""Subscription periods and energy periods, two separate per-contract timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_days_between, month_label
from wattflow.functions.codes import REGISTERS, quality_of_nature, quality_rank, quality_of_rank
from wattflow.operators.contracts import SPINE_ORDER


def subscription_periods(history: DataFrame) -> DataFrame:
    """Periods between consecutive subscription-impacting rows of a contract.

    Each impacting row opens a period that ends at the next one and carries
    the opening row's pdl, power and option.  Open and zero-day periods are
    dropped.
    """
    w = Window.partitionBy("rsc").orderBy(*SPINE_ORDER)
    rows = history.where(F.col("impacte_abonnement"))
    df = rows.select(
        "rsc",
        "pdl",
        F.col("date_evenement").alias("debut"),
        F.lead("date_evenement").over(w).alias("fin"),
        F.col("formule_tarifaire_acheminement").alias("fta"),
        "puissance_souscrite_kva",
    )
    df = df.where(F.col("fin").isNotNull()).withColumn("nb_jours", civil_days_between("debut", "fin"))
    return df.where(F.col("nb_jours") != 0).select(
        "rsc", "pdl", "debut", "fin", "nb_jours", month_label("debut").alias("mois_annee"), "fta",
        "puissance_souscrite_kva",
    )


def _communicating(level) -> Column:
    """Service level is an integer of at least 1."""
    return F.coalesce(level.try_cast("int") >= 1, F.lit(False))


def energy_periods(timeline: DataFrame) -> DataFrame:
    """Energy per register between consecutive readings of each contract.

    Readings are ordered by (date_releve, ordre_index).  A register's energy is
    the closing index minus the opening one, null when either is null; the
    base, hp and hc roll-ups count nulls as 0.  The period takes the closing
    reading's pdl and option; zero-day periods are dropped after differencing,
    which absorbs meter swaps.
    """
    w = Window.partitionBy("rsc").orderBy("date_releve", "ordre_index")
    prev = F.lag(
        F.struct(
            "date_releve",
            "source",
            "nature_index",
            "niveau_ouverture_services",
            *[f"index_{r}_kwh" for r in REGISTERS],
        )
    ).over(w)
    df = timeline.select("*", prev.alias("_prev")).where(F.col("_prev").isNotNull())
    raw = {r: (F.col(f"index_{r}_kwh") - F.col(f"_prev.index_{r}_kwh")).cast("double") for r in REGISTERS}
    z = {r: F.coalesce(raw[r], F.lit(0.0)) for r in REGISTERS}
    rank_open = quality_rank(quality_of_nature(F.col("_prev.nature_index")))
    rank_close = quality_rank(quality_of_nature(F.col("nature_index")))
    df = df.select(
        "rsc",
        "pdl",
        F.col("_prev.date_releve").alias("debut"),
        F.col("date_releve").alias("fin"),
        civil_days_between(F.col("_prev.date_releve"), F.col("date_releve")).alias("nb_jours"),
        month_label(F.col("_prev.date_releve")).alias("mois_annee"),
        F.col("fta"),
        F.col("_prev.source").alias("source_avant"),
        F.col("source").alias("source_apres"),
        quality_of_rank(F.greatest(rank_open, rank_close)).alias("qualite"),
        F.when(
            _communicating(F.col("_prev.niveau_ouverture_services")) & _communicating(F.col("niveau_ouverture_services")),
            F.lit("communicante"),
        )
        .otherwise(F.lit("non_communicante"))
        .alias("statut_communication"),
        sum(z.values()).alias("energie_base_kwh"),
        (z["hp"] + z["hph"] + z["hpb"]).alias("energie_hp_kwh"),
        (z["hc"] + z["hch"] + z["hcb"]).alias("energie_hc_kwh"),
        *[raw[r].alias(f"energie_{r}_kwh") for r in ("hph", "hch", "hpb", "hcb")],
    )
    return df.where(F.col("nb_jours") != 0)
