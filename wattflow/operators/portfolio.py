"""Portfolio views: billed energy, consumption estimates, service cases, contract lookups,
reading selection and feed freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_date, civil_midnight, day_text
from wattflow.functions.codes import REGISTERS, strip_ws
from wattflow.functions.hashing import content_reference

ENERGY = [f"energie_{r}_kwh" for r in REGISTERS]


def grid_rank() -> Column:
    g, c = F.col("code_grille"), F.col("code_calendrier")
    return (
        F.when((g == "D") & (c == "DI000003"), 0)
        .when((g == "D") & (c == "DI000001"), 1)
        .when(g == "D", 2)
        .otherwise(3)
    )


def billed_energy_periods(billed: DataFrame) -> DataFrame:
    """One billed-energy row per (pdl, debut, fin): best grid, then latest delivery.

    The pick is an aggregation on the period key with a map-side partial step.
    """
    cols = ["occurrence_id", "code_grille", "code_calendrier", "code_nature", *ENERGY]
    best = billed.groupBy("pdl", "debut", "fin").agg(
        F.max(F.struct((-grid_rank()).alias("_r"), "modification_date", "date_creation", *cols)).alias("_b")
    )
    return best.select("pdl", "debut", "fin", *[F.col(f"_b.{c}").alias(c) for c in cols])


def window_total() -> Column:
    """Energy of a billed window: base, else hp + hc, else the four registers."""
    e = {r: F.col(f"energie_{r}_kwh") for r in REGISTERS}
    return F.coalesce(e["base"], e["hp"] + e["hc"], e["hph"] + e["hch"] + e["hpb"] + e["hcb"]).cast("double")


def annual_estimate(periods: DataFrame, as_of: str) -> DataFrame:
    """Per point, annual and monthly consumption from the twelve months before `as_of`."""
    day = F.to_date(F.lit(as_of))
    start = F.add_months(day, -12)
    e = {r: F.col(f"energie_{r}_kwh") for r in REGISTERS}
    has4 = e["hph"].isNotNull() & e["hch"].isNotNull() & e["hpb"].isNotNull() & e["hcb"].isNotNull()
    has_hphc = (e["hp"].isNotNull() & e["hc"].isNotNull()) | has4
    p = periods.where((F.col("debut") >= start) & (F.col("debut") < day))
    agg = p.groupBy("pdl").agg(
        F.bool_and(has4).alias("_d4"),
        F.bool_and(has_hphc).alias("_d2"),
        F.sum(window_total()).alias("annuel_kwh"),
        F.sum((e["hph"] + e["hpb"]).cast("double")).alias("_hp4"),
        F.sum((e["hch"] + e["hcb"]).cast("double")).alias("_hc4"),
        F.sum(F.coalesce(e["hp"], e["hph"] + e["hpb"]).cast("double")).alias("_hp2"),
        F.sum(F.coalesce(e["hc"], e["hch"] + e["hcb"]).cast("double")).alias("_hc2"),
        F.sum(F.datediff(F.least(F.col("fin"), day), F.col("debut"))).cast("bigint").alias("jours_couverts"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("code_nature") == "R").alias("_nr"),
        F.bool_or(F.col("code_nature") == "C").alias("regularisation"),
    )
    depth = F.when(F.col("_d4"), "4_cadrans").when(F.col("_d2"), "hp_hc").otherwise("base")
    window_days = F.datediff(day, start)
    qualite = F.when(F.col("_nr") * 2 > F.col("_n"), "réelle").otherwise("estimée")
    suffisant = F.col("jours_couverts") >= window_days
    return agg.select(
        "pdl",
        depth.alias("profondeur"),
        "annuel_kwh",
        F.when(F.col("_d4"), F.col("_hp4")).when(F.col("_d2"), F.col("_hp2")).alias("annuel_hp_kwh"),
        F.when(F.col("_d4"), F.col("_hc4")).when(F.col("_d2"), F.col("_hc2")).alias("annuel_hc_kwh"),
        (F.col("annuel_kwh") / 12).alias("mensuel_kwh"),
        "jours_couverts",
        (F.col("jours_couverts") / 30.4375).alias("mois_couverts"),
        suffisant.alias("suffisant"),
        qualite.alias("qualite"),
        "regularisation",
        ((~suffisant) | (qualite == "estimée")).alias("alerte"),
    )


def latest_milestones(milestones: DataFrame) -> DataFrame:
    """Per (affaire_id, jalon_num), the row of the latest snapshot file."""
    cols = [c for c in milestones.columns if c not in ("affaire_id", "jalon_num", "modification_date", "file_name")]
    best = milestones.groupBy("affaire_id", "jalon_num").agg(
        F.max(F.struct("modification_date", "file_name", *cols)).alias("_m")
    )
    return best.select("affaire_id", "jalon_num", *[F.col(f"_m.{c}").alias(c) for c in ["modification_date", "file_name", *cols]])


def open_cases(milestones: DataFrame, now: Column, exclude: list[str] | None = None, origine: str | None = None) -> DataFrame:
    """Open service cases with the fields of their highest open milestone."""
    exclude = ["AME"] if exclude is None else exclude
    m = latest_milestones(milestones)
    if origine is not None:
        m = m.where(F.col("origine") == origine)
    m = m.where((F.col("statut") == "COURS") | F.col("statut").isNull())
    if exclude:
        m = m.where(F.col("prestation").isNull() | ~F.col("prestation").isin(*exclude))
    fields = ["origine", "statut", "affaire_etat", "affaire_etat_libelle", "prestation", "pdl"]
    agg = m.groupBy("affaire_id").agg(
        F.max(F.struct("jalon_num", *fields)).alias("_h"),
        F.min("jalon_date_heure").alias("premier"),
        F.max("jalon_date_heure").alias("dernier"),
    )
    age = F.call_function("div", F.unix_micros(now) - F.unix_micros(F.col("premier")), F.lit(86_400_000_000))
    return agg.select(
        "affaire_id",
        F.col("_h.origine").alias("origine"),
        F.col("_h.jalon_num").alias("jalon_num"),
        *[F.col(f"_h.{c}").alias(c) for c in ("statut", "affaire_etat", "affaire_etat_libelle", "prestation", "pdl")],
        "premier",
        "dernier",
        age.alias("age_jours"),
    )


ONE_OFF_REFERENCE = ["num_facture", "pdl", "id_ev", "date_debut", "date_fin", "prix_unitaire", "quantite", "montant_ht"]


def one_off_services(f15: DataFrame, rsc: str | None = None) -> DataFrame:
    """One-off service lines (unite 'UNITE') with a content reference; copies kept."""
    df = f15.where(F.col("unite") == "UNITE")
    if rsc is not None:
        df = df.where(F.col("rsc") == rsc)
    return df.select(
        "num_facture", "date_facture", "pdl", "rsc", "id_ev", "libelle_ev", "prix_unitaire", "quantite", "montant_ht",
        "date_debut", "date_fin", content_reference(df, ONE_OFF_REFERENCE).alias("reference"),
    )


def resolve_contracts(case_ids: DataFrame, events: DataFrame, milestones: DataFrame) -> DataFrame:
    """Map each requested case id to its contract, or report why none.

    `case_ids` has one column `id_affaire`; every row gets one answer.
    """
    cands = (
        events.where(F.col("rsc").isNotNull() & F.col("id_affaire").isNotNull())
        .groupBy("id_affaire")
        .agg(F.array_sort(F.collect_set("rsc")).alias("_c"))
    )
    known = milestones.select(F.col("affaire_id").alias("id_affaire")).distinct().withColumn("_known", F.lit(True))
    df = case_ids.join(cands, "id_affaire", "left").join(known, "id_affaire", "left")
    n = F.coalesce(F.size("_c"), F.lit(0))
    rsc = F.when(n == 1, F.get(F.col("_c"), 0))
    err = (
        F.when(n == 1, F.lit(None).cast("string"))
        .when(n > 1, F.concat(F.lit("ambigu: "), F.array_join("_c", ", ")))
        .when(F.coalesce(F.col("_known"), F.lit(False)), F.lit("sans_contrat"))
        .otherwise(F.lit("inconnu"))
    )
    return df.select("id_affaire", rsc.alias("rsc"), err.alias("erreur"))


def contract_first_events(events: DataFrame) -> DataFrame:
    """Per (point, contract), the earliest event instant."""
    return (
        events.where(F.col("rsc").isNotNull())
        .groupBy(strip_ws("pdl").alias("pdl"), "rsc")
        .agg(F.min("date_evenement").alias("_first"))
    )


def nearest_contract(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per order, the contract of its point whose first event is nearest the order date."""
    o = orders.select(F.col("id").alias("order_id"), strip_ws("x_pdl").alias("pdl"), "date_order").where(
        F.col("pdl").isNotNull()
    )
    df = o.join(contract_first_events(events), "pdl", "left")
    gap = F.abs(F.unix_micros("date_order") - F.unix_micros("_first")) / F.lit(86_400_000_000.0)
    best = df.groupBy("order_id", "pdl").agg(
        F.min(F.when(F.col("rsc").isNotNull(), F.struct(gap.alias("g"), F.col("_first").alias("f"), F.col("rsc").alias("r")))).alias("_b")
    )
    best = best.select("order_id", "pdl", F.col("_b.r").alias("rsc"), F.col("_b.g").alias("ecart_jours"))
    picks = best.where(F.col("rsc").isNotNull()).groupBy("rsc").agg(F.count(F.lit(1)).alias("_k"))
    return best.join(picks, "rsc", "left").select(
        "order_id", "pdl", "rsc", "ecart_jours", F.coalesce(F.col("_k") > 1, F.lit(False)).alias("partage")
    )


def assign_active_contract(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each order the single non-terminated contract of its point."""
    ev = events.where(F.col("rsc").isNotNull())
    last = ev.groupBy(strip_ws("pdl").alias("pdl"), "rsc").agg(
        F.max_by("etat_contractuel", F.struct("date_evenement", "occurrence_id")).alias("_etat")
    )
    live = last.where(F.col("_etat").isNull() | (F.col("_etat") != "RESILIE")).groupBy("pdl").agg(
        F.array_sort(F.collect_set("rsc")).alias("candidats")
    )
    o = orders.select(F.col("id").alias("order_id"), strip_ws("x_pdl").alias("pdl"))
    df = o.join(live, "pdl", "left").withColumn("candidats", F.coalesce(F.col("candidats"), F.array().cast("array<string>")))
    n = F.size("candidats")
    return df.select(
        "order_id",
        "pdl",
        F.when(n == 1, F.get(F.col("candidats"), 0)).alias("rsc"),
        F.when(n == 0, "aucun").when(n > 1, "plusieurs").alias("motif"),
        "candidats",
    )


def select_readings(readings: DataFrame, pdls: list[str], flux: str, start: str, end: str) -> DataFrame:
    """Periodic readings of chosen points and feed between two civil dates, inclusive."""
    if flux not in ("R151", "R64"):
        raise ValueError(f"flux must be R151 or R64, not {flux!r}")
    lo = civil_midnight(F.to_date(F.lit(start)))
    hi = civil_midnight(F.date_add(F.to_date(F.lit(end)), 1))
    df = readings.where((F.col("flux") == flux) & (F.col("date_releve") >= lo) & (F.col("date_releve") <= hi))
    if pdls:
        df = df.where(F.col("pdl").isin(*pdls))
    return df


def page_order() -> list[Column]:
    """pdl, then date_releve with nulls first, then occurrence_id, then modification_date."""
    return [F.col("pdl").asc(), F.col("date_releve").asc_nulls_first(), F.col("occurrence_id").asc(), F.col("modification_date").asc()]


def page_readings(readings: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of periodic readings in a fixed order, with the 1-based rank.

    Planned as a distributed top-k (take-ordered) of offset + limit rows; only
    the page itself is numbered in one task.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must be non-negative")
    page = readings.orderBy(*page_order()).offset(offset).limit(limit)
    w = Window.orderBy(*page_order())
    return page.withColumn("rang", (F.row_number().over(w) + F.lit(offset)).cast("bigint"))


FRESHNESS = {
    "contract_events": "date_evenement",
    "periodic_readings": "date_releve",
    "billed_energy": "fin",
    "network_invoice_lines": "date_facture",
    "case_milestones": "jalon_date_heure",
}


def feed_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and latest business date (civil) per feed table."""
    parts = []
    for name, column in FRESHNESS.items():
        df = tables[name]
        latest = F.max(column)
        is_date = dict(df.dtypes)[column] == "date"
        text = day_text(latest) if is_date else day_text(civil_date(latest))
        parts.append(df.agg(F.count(F.lit(1)).alias("nb_lignes"), text.alias("derniere_date")).select(
            F.lit(name).alias("table_name"), "nb_lignes", "derniere_date"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_case_ids(events: DataFrame, milestones: DataFrame) -> DataFrame:
    """All case ids known to the contract events and the case milestones."""
    a = events.where(F.col("id_affaire").isNotNull()).select("id_affaire")
    b = milestones.select(F.col("affaire_id").alias("id_affaire"))
    return a.unionByName(b).distinct()



def select_feed(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows of a feed table matching every predicate (equality, IN, comparisons)."""
    out = df
    for p in predicates:
        out = out.where(p)
    return out
