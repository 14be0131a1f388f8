"""Network charges (TURPE): fixed part from subscribed power, variable part from energy.

The tariff grid is a rule table of a few rows per option and validity; it is
broadcast after a row-count check and matched on the exact option code and on
the validity interval containing the period start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.functions.codes import REGISTERS
from wattflow.functions.money import round_cents
from wattflow.sources.storage import bounded_broadcast

OPEN_END = "2100-01-01 00:00:00"
C4_POWERS = ["puissance_souscrite_hph_kva", "puissance_souscrite_hch_kva", "puissance_souscrite_hpb_kva", "puissance_souscrite_hcb_kva"]


def _grid(grid: DataFrame, columns: list[str]) -> DataFrame:
    g = grid.select(
        F.col("formule_tarifaire_acheminement").alias("_g_fta"),
        F.col("start").alias("_g_start"),
        F.coalesce(F.col("end"), F.lit(OPEN_END).cast("timestamp")).alias("_g_end"),
        *[F.col(c).alias(f"_g_{c}") for c in columns],
    )
    return bounded_broadcast(g)


def _match(periods: DataFrame, grid: DataFrame, how: str = "inner") -> DataFrame:
    cond = (
        (periods["fta"] == grid["_g_fta"])
        & (grid["_g_start"] <= periods["debut"])
        & (periods["debut"] < grid["_g_end"])
    )
    return periods.join(grid, cond, how)


def add_fixed_charge(periods: DataFrame, grid: DataFrame) -> DataFrame:
    """Fixed network charge of each subscription period.

    yearly = b·P + cg + cc, or with four C4 powers (when the period carries
    them and the rule has all four coefficients)
    b_hph·P1 + b_hch·(P2−P1) + b_hpb·(P3−P2) + b_hcb·(P4−P3) + cg + cc.
    turpe_fixe_eur = yearly / 365 · nb_jours, rounded to cents.  Periods with
    no matching rule are dropped.
    """
    g = _grid(grid, ["b", "cg", "cc", "b_hph", "b_hch", "b_hpb", "b_hcb"])
    df = _match(periods, g)
    base = F.col("_g_b") * F.col("puissance_souscrite_kva") + F.col("_g_cg") + F.col("_g_cc")
    yearly = base
    if all(c in periods.columns for c in C4_POWERS):
        p1, p2, p3, p4 = (F.col(c) for c in C4_POWERS)
        four = (
            F.col("_g_b_hph") * p1
            + F.col("_g_b_hch") * (p2 - p1)
            + F.col("_g_b_hpb") * (p3 - p2)
            + F.col("_g_b_hcb") * (p4 - p3)
            + F.col("_g_cg")
            + F.col("_g_cc")
        )
        yearly = F.coalesce(four, base)
    out = df.withColumn("turpe_fixe_eur", round_cents(yearly / 365 * F.col("nb_jours")))
    return out.drop(*[c for c in out.columns if c.startswith("_g_")])


def variable_charge_amount(prefix: str = "_g_") -> F.Column:
    terms = [
        F.coalesce(F.col(f"energie_{r}_kwh") * F.col(f"{prefix}c_{r}") / 100, F.lit(0.0)) for r in REGISTERS
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def add_variable_charge(periods: DataFrame, grid: DataFrame) -> DataFrame:
    """Variable network charge of each energy period.

    Σ energie_<r>_kwh · c_<r> / 100 over the seven registers (null counts 0),
    rounded to cents, plus overrun hours times `cmdps` when the periods carry
    `duree_depassement_h`.  Periods with no matching rule are dropped.
    """
    g = _grid(grid, [f"c_{r}" for r in REGISTERS] + ["cmdps"])
    df = _match(periods, g)
    amount = round_cents(variable_charge_amount())
    if "duree_depassement_h" in periods.columns:
        amount = amount + F.coalesce(F.col("duree_depassement_h") * F.col("_g_cmdps"), F.lit(0.0))
    out = df.withColumn("turpe_variable_eur", amount)
    return out.drop(*[c for c in out.columns if c.startswith("_g_")])


def explain_variable_charge(periods: DataFrame, grid: DataFrame) -> DataFrame:
    """What each register adds to a period's variable charge, unrounded, with the rule's legal reference.

    Registers without energy or rate are left out, as they add nothing.
    """
    df = _match(periods, _grid(grid, [f"c_{r}" for r in REGISTERS] + ["reference"]))
    parts = F.array(*[
        F.struct(F.lit(r).alias("registre"), F.col(f"energie_{r}_kwh").cast("double").alias("energie_kwh"), F.col(f"_g_c_{r}").alias("taux_centimes_kwh"))
        for r in REGISTERS
    ])
    df = df.select("rsc", "debut", "pdl", "fin", "fta", F.explode(parts).alias("p"), F.col("_g_reference").alias("reference"))
    part = F.col("p.energie_kwh") * F.col("p.taux_centimes_kwh") / 100
    return df.where(part.isNotNull()).select(
        "rsc", "debut", "p.registre", "pdl", "fin", "fta", "p.energie_kwh", "p.taux_centimes_kwh", part.alias("part_eur"), "reference"
    )


def price_energy_lines(lines: DataFrame, grid: DataFrame) -> DataFrame:
    """Price caller-supplied energy lines; every line comes back once.

    Lines carry `fta`, `debut` and `energie_<r>_kwh`.  The grid is grouped into
    one array of rules per option, so a left equi-join keeps each line exactly
    once; the rule in force at `debut` is picked inside the array.  Lines get
    `turpe_variable_eur` or an `erreur`: unknown option, or no rule on that
    date.
    """
    cols = [f"c_{r}" for r in REGISTERS]
    rules = grid.groupBy(F.col("formule_tarifaire_acheminement").alias("_g_fta")).agg(
        F.collect_list(
            F.struct(
                F.col("start").alias("start"),
                F.coalesce(F.col("end"), F.lit(OPEN_END).cast("timestamp")).alias("end"),
                *[F.col(c).alias(c) for c in cols],
            )
        ).alias("_rules")
    )
    rules = bounded_broadcast(rules)
    df = lines.join(rules, lines["fta"] == rules["_g_fta"], "left")
    valid = F.filter("_rules", lambda r: (r["start"] <= F.col("debut")) & (F.col("debut") < r["end"]))
    rule = F.get(F.array_sort(valid, lambda a, b: F.when(a["start"] > b["start"], -1).when(a["start"] < b["start"], 1).otherwise(0)), 0)
    df = df.withColumn("_rule", rule)
    for c in cols:
        df = df.withColumn(f"_g_{c}", F.col(f"_rule.{c}"))
    amount = round_cents(variable_charge_amount())
    err = (
        F.when(F.col("_rules").isNull(), F.concat(F.lit("fta inconnue: "), F.coalesce(F.col("fta"), F.lit("∅"))))
        .when(F.col("_rule").isNull(), F.lit("aucune règle à cette date"))
    )
    out = df.withColumn("turpe_variable_eur", F.when(err.isNull(), amount)).withColumn("erreur", err)
    return out.drop("_rules", "_rule", *[c for c in out.columns if c.startswith("_g_")])
