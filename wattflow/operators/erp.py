"""Supplier ERP: invoice lines of a billing campaign reconciled with metered quantities.

ERP exports are tables: orders (with the list of their invoice ids) and
invoice lines (with their invoice header).  Following an order to its lines is
an explode of the id list and an equi-join on the invoice id, so it runs as a
shuffle join however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_midnight
from wattflow.functions.codes import strip_ws

RECONCILED_CATEGORIES = ["Base", "HP", "HC", "Abonnements"]


def campaign_anchor(month: str) -> Column:
    """The 5th of the month after `month` (yyyy-MM): the campaign's invoice date."""
    return F.date_add(F.add_months(F.to_date(F.lit(month + "-01")), 1), 4)


def month_end_instant(month: str) -> Column:
    """Instant of the civil midnight ending the month's last day."""
    return civil_midnight(F.add_months(F.to_date(F.lit(month + "-01")), 1))


def order_invoice_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (order, invoice line) pair reached through the order's invoice ids."""
    links = orders.select(
        F.col("id").alias("order_id"),
        F.col("name").alias("order_name"),
        "state",
        strip_ws("x_pdl").alias("pdl"),
        F.col("x_ref_situation_contractuelle").alias("rsc"),
        "x_lisse",
        F.explode("invoice_ids").alias("move_id"),
    )
    return links.join(lines.withColumnRenamed("id", "line_id"), "move_id", "inner")


def month_invoice_lines(orders: DataFrame, lines: DataFrame, month: str) -> DataFrame:
    """Invoice lines of confirmed orders dated on the campaign's invoice date."""
    confirmed = orders.where(F.col("state") == "sale")
    dated = lines.where(F.col("invoice_date") == campaign_anchor(month))
    df = order_invoice_lines(confirmed, dated)
    return df.select(
        "order_id", "order_name", "pdl", "rsc", "x_lisse", "move_id", "line_id", "invoice_date",
        F.col("categ_name").alias("categorie_produit"), "quantity",
        (F.col("move_state") == "draft").alias("est_brouillon"),
    )


def reconcile_invoice_lines(
    month_lines: DataFrame, monthly: DataFrame, spine: DataFrame, month: str, strict: bool = True
) -> DataFrame:
    """Join each line to its contract's month and last known meter.

    `quantite_reseau` is the metered quantity of the line's category; draft
    lines are flagged `a_facturer` (quantity > 0) or `a_supprimer` (= 0).  With
    `strict`, a kept line without a contract reference makes the job fail;
    otherwise such a line stays unmatched (null quantity, neither flag).
    """
    kept = month_lines.where(F.col("categorie_produit").isin(*RECONCILED_CATEGORIES))
    if strict:
        kept = kept.withColumn(
            "rsc",
            F.when(F.col("rsc").isNull(), F.raise_error(F.lit("invoice line without contract reference (rsc)")))
            .otherwise(F.col("rsc")),
        )
    m = monthly.where(F.col("mois_annee") == month).select(
        "rsc", "debut", "fin", "qualite", "nb_jours", "energie_base_kwh", "energie_hp_kwh", "energie_hc_kwh",
        "turpe_fixe_eur", "turpe_variable_eur",
    )
    meter = (
        spine.where(F.col("date_evenement") <= month_end_instant(month))
        .groupBy("rsc")
        .agg(F.max_by("num_compteur", F.struct("date_evenement", "is_boundary", "occurrence_id")).alias("num_compteur"))
    )
    df = kept.join(m, "rsc", "left").join(meter, "rsc", "left")
    cat = F.col("categorie_produit")
    qty = (
        F.when(cat == "Base", F.col("energie_base_kwh"))
        .when(cat == "HP", F.col("energie_hp_kwh"))
        .when(cat == "HC", F.col("energie_hc_kwh"))
        .when(cat == "Abonnements", F.col("nb_jours").cast("double"))
    )
    df = df.withColumn("quantite_reseau", qty)
    draft = F.coalesce(F.col("est_brouillon"), F.lit(False))
    return df.withColumn("a_facturer", draft & F.coalesce(F.col("quantite_reseau") > 0, F.lit(False))).withColumn(
        "a_supprimer", draft & F.coalesce(F.col("quantite_reseau") == 0, F.lit(False))
    )


def billing_summary(reconciled: DataFrame) -> DataFrame:
    """One row: distinct points, lines to bill, lines to delete."""
    return reconciled.agg(
        F.count_distinct("pdl").alias("nb_pdl"),
        F.count_if(F.col("a_facturer")).alias("nb_a_facturer"),
        F.count_if(F.col("a_supprimer")).alias("nb_a_supprimer"),
    )


def quantity_updates(reconciled: DataFrame) -> DataFrame:
    """(line_id, quantity) for metered lines not on flat payment."""
    df = reconciled.where(F.col("quantite_reseau").isNotNull() & ~F.coalesce(F.col("x_lisse"), F.lit(False)))
    return df.groupBy("line_id").agg(F.min("quantite_reseau").alias("quantity"))


def moved_points(reconciled: DataFrame) -> DataFrame:
    """Lines of points that had more than one contract in the month."""
    moved = (
        reconciled.where(F.col("pdl").isNotNull() & F.col("rsc").isNotNull())
        .groupBy("pdl")
        .agg(F.count_distinct("rsc").alias("_n"))
        .where(F.col("_n") > 1)
        .select("pdl")
    )
    return reconciled.join(moved, "pdl", "left_semi")


def premature_drafts(reconciled: DataFrame, events: DataFrame, month: str) -> DataFrame:
    """Unmatched draft lines whose contract starts only after the billed month."""
    first = events.where(F.col("rsc").isNotNull()).groupBy("rsc").agg(F.min("date_evenement").alias("premier_evenement"))
    df = reconciled.where(F.col("est_brouillon") & F.col("qualite").isNull()).join(first, "rsc", "inner")
    return df.where(F.col("premier_evenement") > month_end_instant(month))


def order_statuses(reconciled: DataFrame, sample_pct: float = 5.0, seed: str = "0") -> DataFrame:
    """Per order, 'draft' unless all its lines are up to date; up-to-date orders
    are 'populated' for a seeded audit sample, else 'checked'.

    A line is up to date when its month has a quality that is not
    'incalculable', or when the contract is on flat payment.  The sample is a
    hash of the order id and the seed, so reruns pick the same orders.
    """
    up_to_date = F.col("qualite").isNotNull() & (
        (F.col("qualite") != "incalculable") | F.coalesce(F.col("x_lisse"), F.lit(False))
    )
    per_order = reconciled.groupBy("order_id", "order_name").agg(F.bool_and(up_to_date).alias("a_jour"))
    bucket = F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(seed), F.col("order_id").cast("string"))), 1, 8), 16, 10).cast(
        "bigint"
    ) % 10000
    sampled = bucket < F.lit(int(sample_pct * 100))
    status = F.when(~F.col("a_jour"), F.lit("draft")).when(sampled, F.lit("populated")).otherwise(F.lit("checked"))
    return per_order.select("order_id", "order_name", "a_jour", status.alias("x_invoicing_state"))


def invoice_headers(reconciled: DataFrame) -> DataFrame:
    """Distinct invoice header per invoice and contract."""
    return reconciled.where(F.col("debut").isNotNull()).select(
        "move_id", "rsc", "pdl", "debut", "fin", "num_compteur",
        (F.coalesce(F.col("turpe_fixe_eur"), F.lit(0.0)) + F.coalesce(F.col("turpe_variable_eur"), F.lit(0.0))).alias(
            "turpe_eur"
        ),
    ).distinct()


def prebilling_checks(orders: DataFrame, lines: DataFrame, today: str) -> DataFrame:
    """Six checks on confirmed orders with a point, in one long table.

    controle is one of: sans_rsc, sans_date_cfne, etat_facturation (objet the
    state, '(non défini)' when null, nb the order count), facture_brouillon
    (objet the invoice id), lisse_quantite_1 (objet the line id: a flat-payment
    energy line of quantity 1), brouillon_mal_date (objet the draft invoice
    undated or not dated the 5th of today's month).
    """
    o = orders.where((F.col("state") == "sale") & F.col("x_pdl").isNotNull() & (strip_ws("x_pdl") != ""))
    one = F.lit(1).cast("bigint")
    missing_rsc = o.where(F.col("x_ref_situation_contractuelle").isNull()).select(
        F.lit("sans_rsc").alias("controle"), F.col("name").alias("order_name"), F.lit(None).cast("string").alias("objet"), one.alias("nb")
    )
    missing_cfne = o.where(F.col("x_date_cfne").isNull()).select(
        F.lit("sans_date_cfne").alias("controle"), F.col("name").alias("order_name"), F.lit(None).cast("string").alias("objet"), one.alias("nb")
    )
    states = o.groupBy(F.coalesce(F.col("x_invoicing_state"), F.lit("(non défini)")).alias("objet")).agg(
        F.count(F.lit(1)).alias("nb")
    ).select(F.lit("etat_facturation").alias("controle"), F.lit(None).cast("string").alias("order_name"), "objet", "nb")
    ol = order_invoice_lines(o, lines)
    drafts = ol.where(F.col("move_state") == "draft")
    draft_invoices = drafts.groupBy("order_name", "move_id").agg(F.count(F.lit(1)).alias("nb")).select(
        F.lit("facture_brouillon").alias("controle"), "order_name", F.col("move_id").cast("string").alias("objet"), "nb"
    )
    flat_ones = ol.where(
        F.coalesce(F.col("x_lisse"), F.lit(False)) & F.col("categ_name").isin("Base", "HP", "HC") & (F.col("quantity") == 1)
    ).select(F.lit("lisse_quantite_1").alias("controle"), "order_name", F.col("line_id").cast("string").alias("objet"), one.alias("nb"))
    fifth = F.date_add(F.trunc(F.to_date(F.lit(today)), "month"), 4)
    misdated = drafts.where(F.col("invoice_date").isNull() | (F.col("invoice_date") != fifth)).groupBy(
        "order_name", "move_id"
    ).agg(F.count(F.lit(1)).alias("nb")).select(
        F.lit("brouillon_mal_date").alias("controle"), "order_name", F.col("move_id").cast("string").alias("objet"), "nb"
    )
    return missing_rsc.unionByName(missing_cfne).unionByName(states).unionByName(draft_invoices).unionByName(
        flat_ones
    ).unionByName(misdated)
