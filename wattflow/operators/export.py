"""Billing export: one month of billing periods with taxes, reading trace and a content hash,
validated before it is written as JSON lines; and the point timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_day_text, civil_wall
from wattflow.functions.codes import REGISTERS, register_family
from wattflow.functions.hashing import content_reference, instant_text
from wattflow.functions.money import round_cents
from wattflow.operators.contracts import distinct_events
from wattflow.operators.taxes import add_rate_in_force, rate_history

EXPORT_COLUMNS = [
    "rsc", "pdl", "mois_annee", "debut", "fin", "nb_jours", "puissance_moyenne_kva", "fta", "energie_base_kwh",
    "energie_hp_kwh", "energie_hc_kwh", "turpe_fixe_eur", "turpe_variable_eur", "cta_eur", "taux_accise_eur_mwh",
    "has_changement", "qualite", "statut_communication", "releves_utilises",
]


def reading_trace(monthly: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per billing row, the ordered identified readings of its contract inside [debut, fin].

    Both bounds are inclusive.  The trace is empty unless the month's quality
    is 'réelle' or 'estimée'.  The join is on rsc with a range condition, so
    each contract's readings only meet that contract's months.  An item names
    the event behind an event reading and the register family of the meter; what
    does not apply is null here and left out of the written JSON and its hash.
    """
    # A reading inside [debut, fin] of a billing month belongs to that month or
    # closes it at the next month's first instant, so each reading is offered
    # to its own month and the previous one: the join is on (rsc, month) and
    # stays linear in a contract's history.
    by_event = F.col("source") == "flux_C15"
    reading_month = F.to_date(civil_wall("date_releve"))
    t = timeline.where(F.col("releve_id").isNotNull()).select(
        F.col("rsc").alias("_t_rsc"),
        F.explode(F.array(
            F.date_format(reading_month, "yyyy-MM"), F.date_format(F.add_months(reading_month, -1), "yyyy-MM")
        )).alias("_t_month"),
        F.col("date_releve").alias("_t_date"),
        F.struct(
            F.col("date_releve").alias("_order"),
            F.col("ordre_index").alias("_order2"),
            # Item fields in name order, so the item's JSON is key-sorted.
            *[
                field.alias(name)
                for name, field in sorted({
                    "date_releve": instant_text(F.col("date_releve")),
                    "nature_index": F.col("nature_index"),
                    "origine_releve": F.when(by_event, F.lit("événementiel")).otherwise(F.lit("périodique")),
                    "evenement": F.when(by_event, F.col("evenement_declencheur")),
                    "famille_cadrans": register_family("id_calendrier_distributeur"),
                    "releve_id": F.col("releve_id"),
                    **{f"index_{r}_kwh": F.col(f"index_{r}_kwh") for r in REGISTERS},
                }.items())
            ],
        ).alias("_item"),
    )
    key = ["rsc", "pdl", "mois_annee"]
    m = monthly.select(*key, "debut", "fin", "qualite")
    cond = (
        (m["rsc"] == t["_t_rsc"]) & (m["mois_annee"] == t["_t_month"])
        & (t["_t_date"] >= m["debut"]) & (t["_t_date"] <= m["fin"])
    )
    keep = F.col("qualite").isin("réelle", "estimée") & F.col("_item").isNotNull()
    grouped = m.join(t, cond, "left").groupBy(*key).agg(
        F.sort_array(F.collect_list(F.when(keep, F.col("_item")))).alias("_items")
    )
    items = F.transform("_items", lambda s: s.dropFields("_order", "_order2"))
    return monthly.join(grouped.select(*key, items.alias("releves_utilises")), key, "left")


def billing_export(monthly: DataFrame, timeline: DataFrame, rates: DataFrame, month: str, rsc: str | None = None) -> DataFrame:
    """One month of billing periods in export order with CTA amount, excise rate, trace and hash."""
    m = monthly.where(F.col("mois_annee") == month)
    if rsc is not None:
        m = m.where(F.col("rsc") == rsc)
    m = add_rate_in_force(m, rate_history(rates, "cta"), F.col("debut"), "_taux_cta")
    m = add_rate_in_force(m, rate_history(rates, "accise"), F.col("debut"), "taux_accise_eur_mwh")
    m = m.withColumn("cta_eur", round_cents(F.col("turpe_fixe_eur") * F.col("_taux_cta") / 100))
    out = reading_trace(m, timeline).select(*EXPORT_COLUMNS)
    return out.withColumn("source_hash", content_reference(out, EXPORT_COLUMNS, nested_nulls=False))


def export_violations(export: DataFrame) -> DataFrame:
    """Rule checks of the export in one pass: one row per rule with its violation count."""
    rules = {
        "rsc_non_null": F.col("rsc").isNull(),
        "debut_avant_fin": ~(F.col("debut") < F.col("fin")),
        "nb_jours_positif": F.col("nb_jours") <= 0,
        "changement_coherent": F.col("has_changement").isNull(),
        "qualite_connue": ~F.col("qualite").isin("réelle", "estimée", "incalculable"),
        "statut_connu": ~F.col("statut_communication").isin("communicante", "non_communicante"),
    }
    counts = export.agg(*[F.count_if(F.coalesce(v, F.lit(True))).alias(k) for k, v in rules.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("regle"), F.col(k).alias("nb_violations")) for k in rules
    ])).alias("_v")).select("_v.*")


def write_json_lines(df: DataFrame, path: str, violations: DataFrame) -> None:
    """Write `df` as JSON lines only when no rule is violated; otherwise raise.

    Fields that a traced reading lacks are left out; null columns are kept.
    """
    traced = F.parse_json(F.to_json("releves_utilises"))
    export_table(df.withColumn("releves_utilises", traced) if "releves_utilises" in df.columns else df, path, "json", violations)


def point_timeline(events: DataFrame, timeline: DataFrame, energy: DataFrame) -> DataFrame:
    """Events, identified readings and energy periods in one table tagged by type_ligne.

    Ordered by contract, date, then family (event, reading, energy period).
    """
    ev = distinct_events(events.where(F.col("rsc").isNotNull())).select(
        "rsc", "pdl", F.col("date_evenement").alias("date"), F.lit("evenement").alias("type_ligne"), F.lit(0).alias("_fam"),
        "evenement_declencheur", F.col("formule_tarifaire_acheminement").alias("fta"), "puissance_souscrite_kva",
        F.col("occurrence_id").alias("reference"),
    )
    rd = timeline.where(F.col("releve_id").isNotNull()).select(
        "rsc", "pdl", F.col("date_releve").alias("date"), F.lit("releve").alias("type_ligne"), F.lit(1).alias("_fam"),
        "source", "nature_index", "ordre_index", F.col("releve_id").alias("reference"),
        *[f"index_{r}_kwh" for r in REGISTERS],
    )
    en = energy.select(
        "rsc", "pdl", F.col("debut").alias("date"), F.lit("periode_energie").alias("type_ligne"), F.lit(2).alias("_fam"),
        "fin", "nb_jours", "qualite", "fta", "energie_base_kwh", "energie_hp_kwh", "energie_hc_kwh",
        F.concat_ws("|", F.col("rsc"), civil_day_text("debut")).alias("reference"),
    )
    rows = ev.unionByName(rd, allowMissingColumns=True).unionByName(en, allowMissingColumns=True)
    return rows.orderBy("rsc", "date", "_fam", "reference").drop("_fam")


def export_table(df: DataFrame, path: str, fmt: str, violations: DataFrame | None = None, omit_nulls: bool = False) -> None:
    """Validate, then write `df` as JSON lines, CSV or Parquet; any violation means no output."""
    if violations is not None:
        bad = violations.where(F.col("nb_violations") > 0).collect()
        if bad:
            raise ValueError("export rejected: " + ", ".join(f"{r['regle']}={r['nb_violations']}" for r in bad))
    writer = df.write.mode("errorifexists")
    if fmt == "json":
        writer.option("ignoreNullFields", str(omit_nulls).lower()).json(path)
    elif fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
