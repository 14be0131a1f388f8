"""Monthly billing periods: per contract and civil month, subscription and energy merged.

Aggregations are keyed by (rsc, pdl, mois_annee); a contract has a few
sub-periods per month, so partial aggregation keeps the shuffle small and no
group is large.  Money is summed as decimals so the result does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.functions.civil import (
    civil_date,
    civil_days_between,
    civil_midnight,
    month_label,
    month_start_instant,
    readable_day,
)
from wattflow.functions.codes import quality_of_rank, quality_rank
from wattflow.functions.money import exact_sum

MONTH_KEY = ["rsc", "pdl", "mois_annee"]


def power_memo(subperiods) -> F.Column:
    """'14 jours à 6kVA, puis le 15/03/2025 : 17 jours à 9kVA' over sorted sub-periods."""
    def item(s, i):
        power = s["puissance_souscrite_kva"].cast("bigint")
        first = F.format_string("%d jours à %dkVA", s["nb_jours"], power)
        d = civil_date(s["debut"])
        later = F.format_string(
            "puis le %02d/%02d/%04d : %d jours à %dkVA", F.dayofmonth(d), F.month(d), F.year(d), s["nb_jours"], power
        )
        return F.when(i == 0, first).otherwise(later)

    return F.array_join(F.transform(subperiods, item), ", ")


def monthly_subscriptions(periods: DataFrame) -> DataFrame:
    """Per contract and civil month: days, fixed charge, mean power, memo.

    The mean power is day-weighted; fta is the earliest sub-period's; the memo
    is empty unless the power really changes within the month.
    """
    subs = F.sort_array(F.collect_list(F.struct("debut", "nb_jours", "puissance_souscrite_kva")))
    agg = periods.groupBy(*MONTH_KEY).agg(
        F.sum("nb_jours").cast("bigint").alias("nb_jours"),
        exact_sum("turpe_fixe_eur").alias("turpe_fixe_eur"),
        exact_sum(F.col("puissance_souscrite_kva") * F.col("nb_jours")).alias("_pj"),
        F.min_by("fta", F.struct("debut", "fta")).alias("fta"),
        F.min("debut").alias("debut"),
        F.max("fin").alias("fin"),
        F.count(F.lit(1)).alias("nb_sous_periodes_abo"),
        F.count_distinct("puissance_souscrite_kva").alias("_np"),
        subs.alias("_subs"),
    )
    return agg.select(
        *MONTH_KEY,
        "debut",
        "fin",
        "nb_jours",
        (F.col("_pj") / F.col("nb_jours")).alias("puissance_moyenne_kva"),
        "fta",
        "turpe_fixe_eur",
        "nb_sous_periodes_abo",
        (F.col("nb_sous_periodes_abo") > 1).alias("has_changement"),
        F.when(F.col("_np") > 1, power_memo(F.col("_subs"))).otherwise(F.lit("")).alias("memo_puissance"),
    )


def monthly_energy(periods: DataFrame) -> DataFrame:
    """Per contract and civil month: energy, variable charge, worst quality."""
    agg = periods.groupBy(*MONTH_KEY).agg(
        F.coalesce(exact_sum("energie_base_kwh"), F.lit(0.0)).alias("energie_base_kwh"),
        F.coalesce(exact_sum("energie_hp_kwh"), F.lit(0.0)).alias("energie_hp_kwh"),
        F.coalesce(exact_sum("energie_hc_kwh"), F.lit(0.0)).alias("energie_hc_kwh"),
        F.coalesce(exact_sum("turpe_variable_eur"), F.lit(0.0)).alias("turpe_variable_eur"),
        F.min("debut").alias("debut"),
        F.max("fin").alias("fin"),
        F.count(F.lit(1)).alias("nb_sous_periodes_energie"),
        F.max(quality_rank("qualite")).alias("_q"),
        F.bool_and(F.col("statut_communication") == "communicante").alias("_c"),
    )
    return agg.select(
        *MONTH_KEY,
        "debut",
        "fin",
        "energie_base_kwh",
        "energie_hp_kwh",
        "energie_hc_kwh",
        "turpe_variable_eur",
        "nb_sous_periodes_energie",
        quality_of_rank("_q").alias("qualite"),
        F.when(F.coalesce(F.col("_c"), F.lit(False)), F.lit("communicante"))
        .otherwise(F.lit("non_communicante"))
        .alias("statut_communication"),
    )


def monthly_billing(subscriptions: DataFrame, energy: DataFrame) -> DataFrame:
    """Subscription and energy months merged on (rsc, pdl, mois_annee).

    Subscription bounds win; missing numbers are 0, a missing option
    'INCONNU', missing counts 1 and 0, missing quality 'incalculable' and
    status 'non_communicante'.
    """
    s = subscriptions.select(*MONTH_KEY, *[F.col(c).alias(f"s_{c}") for c in subscriptions.columns if c not in MONTH_KEY])
    e = energy.select(*MONTH_KEY, *[F.col(c).alias(f"e_{c}") for c in energy.columns if c not in MONTH_KEY])
    df = s.join(e, MONTH_KEY, "full")
    debut = F.coalesce("s_debut", "e_debut")
    fin = F.coalesce("s_fin", "e_fin")
    n_abo = F.coalesce(F.col("s_nb_sous_periodes_abo"), F.lit(1).cast("bigint"))
    n_en = F.coalesce(F.col("e_nb_sous_periodes_energie"), F.lit(0).cast("bigint"))
    return df.select(
        *MONTH_KEY,
        debut.alias("debut"),
        fin.alias("fin"),
        F.coalesce(F.col("s_nb_jours"), civil_days_between(debut, fin).cast("bigint")).alias("nb_jours"),
        F.coalesce(F.col("s_puissance_moyenne_kva"), F.lit(0.0)).alias("puissance_moyenne_kva"),
        F.coalesce(F.col("s_fta"), F.lit("INCONNU")).alias("fta"),
        F.coalesce(F.col("e_energie_base_kwh"), F.lit(0.0)).alias("energie_base_kwh"),
        F.coalesce(F.col("e_energie_hp_kwh"), F.lit(0.0)).alias("energie_hp_kwh"),
        F.coalesce(F.col("e_energie_hc_kwh"), F.lit(0.0)).alias("energie_hc_kwh"),
        F.coalesce(F.col("s_turpe_fixe_eur"), F.lit(0.0)).alias("turpe_fixe_eur"),
        F.coalesce(F.col("e_turpe_variable_eur"), F.lit(0.0)).alias("turpe_variable_eur"),
        n_abo.alias("nb_sous_periodes_abo"),
        n_en.alias("nb_sous_periodes_energie"),
        ((n_abo > 1) | (n_en > 1)).alias("has_changement"),
        F.coalesce(F.col("e_qualite"), F.lit("incalculable")).alias("qualite"),
        F.coalesce(F.col("e_statut_communication"), F.lit("non_communicante")).alias("statut_communication"),
        F.coalesce(F.col("s_memo_puissance"), F.lit("")).alias("memo_puissance"),
    )


def billing_month(monthly: DataFrame, month: str | None = None, rsc: str | None = None) -> DataFrame:
    """Monthly billing rows whose debut falls in a civil month.

    Without `month`, the greatest mois_annee present is used; it is computed
    as a one-row aggregate joined back, so no value goes through the driver.
    """
    df = monthly
    if rsc is not None:
        df = df.where(F.col("rsc") == rsc)
    if month is not None:
        return df.where(month_label("debut") == month)
    latest = monthly.agg(F.max("mois_annee").alias("_m"))
    return df.join(F.broadcast(latest), month_label(df["debut"]) == latest["_m"], "inner").drop("_m")


def with_period_labels(df: DataFrame) -> DataFrame:
    """Add French civil labels of the bounds: '01 mars 2025', or 'en cours' when open."""
    return df.withColumn("debut_lisible", readable_day("debut")).withColumn("fin_lisible", readable_day("fin"))


def month_bounds(month: str):
    """Instants of the civil month's first midnight and of the next month's."""
    start = month_start_instant(F.lit(month))
    nxt = F.add_months(F.to_date(F.lit(month + "-01")), 1)
    return start, civil_midnight(nxt)
