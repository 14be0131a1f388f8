"""Large sites: how long each contract situation held, and its monthly fixed network charge.

Contract documents are snapshots: a situation comes again in every later one,
possibly corrected, and a new situation may begin before the last one's end
date.  The latest delivery of each situation counts, and each ends where the
next one of its point begins, so that no day is priced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_midnight
from wattflow.operators.tariffs import C4_POWERS, add_fixed_charge
from wattflow.sources.documents import flatten_c12


def contract_situations(landed: DataFrame, bound: str) -> DataFrame:
    """One row per situation of landed C12 documents: pdl, debut, fin (exclusive, `bound` at most), fta, powers.

    `puissances_decroissantes` marks those whose powers fall from one time
    class to the next, against the rules of the tariff.  Situations without a
    point or start are left out.
    """
    delivery = landed.where("flux_type = 'flux_C12'").select(F.col("file_name").alias("_file"), "modification_date")
    place = F.regexp_extract("occurrence_id", r"^(.*)#(\d+)$", 1), F.regexp_extract("occurrence_id", r"^(.*)#(\d+)$", 2).cast("int")
    rows = flatten_c12(landed).where("pdl is not null and date_debut is not null").withColumn("_file", place[0]).withColumn("_rank", place[1]).join(delivery, "_file")
    latest = rows.groupBy("pdl", "date_debut").agg(F.max_by(F.struct(*rows.columns), F.struct("modification_date", "_file", "_rank")).alias("s"))
    following = F.lead("date_debut").over(W.partitionBy("pdl").orderBy("date_debut"))
    powers = F.filter(F.array(*C4_POWERS), lambda p: p.isNotNull())
    return latest.select(
        "pdl",
        F.col("date_debut").alias("debut"),
        F.least(F.date_add("s.date_fin", 1), following, F.lit(bound).cast("date")).alias("fin"),
        F.col("s.option_tarifaire").alias("fta"),
        F.col("s.puissance_souscrite_base_kva").alias("puissance_souscrite_kva"),
        *[F.col(f"s.{p}").alias(p) for p in C4_POWERS],
    ).withColumn("puissances_decroissantes", F.array_sort(powers) != powers)


def monthly_pieces(situations: DataFrame) -> DataFrame:
    """Situations cut at the 1st of each month: debut, fin, nb_jours, mois_annee beside their other columns."""
    months = F.sequence(F.trunc("debut", "month"), F.date_sub("fin", 1), F.expr("interval 1 month"))
    cut = situations.where("debut < fin").withColumn("_month", F.explode(months))
    pieces = cut.withColumn("debut", F.greatest("debut", "_month")).withColumn("fin", F.least("fin", F.add_months("_month", 1)))
    return pieces.withColumn("nb_jours", F.date_diff("fin", "debut")).withColumn("mois_annee", F.date_format("_month", "yyyy-MM")).drop("_month")


def large_site_charges(situations: DataFrame, grid: DataFrame) -> DataFrame:
    """Fixed network charge of each situation and month.

    Situations with falling powers, months without a rule and those without the
    powers that their rule needs have no row.
    """
    pieces = monthly_pieces(situations.where("not puissances_decroissantes"))
    dated = pieces.withColumnRenamed("debut", "_debut").withColumn("debut", civil_midnight(F.col("_debut")))
    priced = add_fixed_charge(dated, grid).where("turpe_fixe_eur is not null")
    return priced.select("pdl", F.col("_debut").alias("debut"), "fin", "mois_annee", "nb_jours", "fta", "turpe_fixe_eur")
