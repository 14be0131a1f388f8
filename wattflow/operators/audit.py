"""Data-quality audits: archive numbering and completeness, contract-event consistency,
and per-table rule checks.  Each returns a DataFrame of findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.functions.codes import ENTRY_CODES, EXIT_CODES, REGISTERS, is_exit
from wattflow.operators.contracts import distinct_events

# Archive name layouts per feed, fields split on '_': x ignored, F the feed,
# K a series-key field, N the five-digit number, R and U the rank and total
# of a multi-part delivery, T the yyyyMMddHHmmss timestamp before '.zip'.
ARCHIVE_LAYOUTS = {
    "C15": "x_F_x_K_K_N_T",
    "R15": "x_F_x_K_K_N_T",
    "C12": "x_F_x_K_N_T",
    "F15": "x_F_K_K_K_K_K_K_x_N_T",
    "F12": "x_F_K_K_K_N_x_x_T",
    "X12": "x_F_K_N_T",
    "X13": "x_F_K_N_T",
    "R151": "x_F_x_x_K_N_x_R_U_T",
}


def _layout_fields(flux: Column, parts: Column):
    """Per-layout expressions: recognised flag, key, number, timestamp."""
    recognised, key, number, stamp = [], [], [], []
    for feed, layout in ARCHIVE_LAYOUTS.items():
        fields = layout.split("_")
        n = len(fields)
        is_feed = flux == feed
        k_parts = [F.get(parts, i) for i, f in enumerate(fields) if f == "K"]
        n_pos = fields.index("N")
        t_pos = fields.index("T")
        ok = (
            (F.size(parts) == n)
            & (F.get(parts, 1) == feed)
            & F.get(parts, n_pos).rlike(r"^[0-9]{5}$")
            & F.get(parts, t_pos).rlike(r"^[0-9]{14}\.zip$")
        )
        recognised.append((is_feed, ok))
        key.append((is_feed, F.concat_ws("|", F.lit(feed), *k_parts)))
        number.append((is_feed, F.get(parts, n_pos)))
        stamp.append((is_feed, F.substring(F.get(parts, t_pos), 1, 14)))

    def chain(pairs):
        expr = None
        for cond, value in pairs:
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    return chain(recognised), chain(key), chain(number), chain(stamp)


def parse_archive_names(archives: DataFrame) -> DataFrame:
    """Archives of the audited feeds with their series key, number and timestamp."""
    a = archives.where(F.col("flux").isin(*ARCHIVE_LAYOUTS))
    parts = F.split(F.col("zip_name"), "_")
    ok, key, number, stamp = _layout_fields(F.col("flux"), parts)
    r151_rank = F.when(F.col("flux") == "R151", F.get(parts, 7))
    r151_total = F.when(F.col("flux") == "R151", F.get(parts, 8))
    return a.select(
        "zip_name", "flux", "members",
        F.coalesce(ok, F.lit(False)).alias("reconnu"),
        key.alias("cle"), number.alias("numero"), stamp.alias("horodatage"),
        r151_rank.alias("rang"), r151_total.alias("total"),
    )


def _previous_in_series(ok: DataFrame) -> DataFrame:
    """Add `_prev` (previous number in the series) and `_tail` (last archive of the series).

    Order within a series is (timestamp, number, name).  A series may hold a
    large share of all archives, so no window runs over a whole series: the
    lag is taken within (series, civil day of the timestamp) buckets, and the
    first archive of each bucket takes the last number of the series' previous
    non-empty bucket from a one-row-per-bucket summary.
    """
    order = [F.col("horodatage"), F.col("_n"), F.col("zip_name")]
    ok = ok.withColumn("_bucket", F.substring("horodatage", 1, 8))
    w_in = Window.partitionBy("cle", "_bucket").orderBy(*order)
    ok = ok.withColumn("_prev_in", F.lag("_n").over(w_in)).withColumn("_rank_in", F.row_number().over(w_in))
    last = ok.groupBy("cle", "_bucket").agg(F.max(F.struct("horodatage", "_n", "zip_name")).alias("_last"))
    w_b = Window.partitionBy("cle").orderBy("_bucket")
    last = last.select(
        "cle", "_bucket",
        F.lag(F.col("_last._n")).over(w_b).alias("_prev_bucket"),
        F.col("_last.zip_name").alias("_last_zip"),
        F.lead("_bucket").over(w_b).isNull().alias("_final_bucket"),
    )
    ok = ok.join(last, ["cle", "_bucket"])
    prev = F.when(F.col("_rank_in") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev_in"))
    tail = F.col("_final_bucket") & (F.col("zip_name") == F.col("_last_zip"))
    return ok.withColumn("_prev", prev).withColumn("_tail", tail)


def audit_archive_sequences(archives: DataFrame) -> DataFrame:
    """Gaps in each series' numbering, its unverifiable tail, unrecognised names."""
    p = parse_archive_names(archives)
    bad = p.where(~F.col("reconnu")).select(
        F.lit("nom_non_reconnu").alias("anomalie"), "flux", F.lit(None).cast("string").alias("cle"),
        F.lit(None).cast("string").alias("detail"), "zip_name",
    )
    ok = _previous_in_series(p.where(F.col("reconnu")).withColumn("_n", F.col("numero").cast("int")))
    a, b = F.col("_prev"), F.col("_n")
    gap_text = F.when(b == a + 2, F.lpad((a + 1).cast("string"), 5, "0")).otherwise(
        F.concat(F.lpad((a + 1).cast("string"), 5, "0"), F.lit("-"), F.lpad((b - 1).cast("string"), 5, "0"))
    )
    gaps = ok.where(b > a + 1).select(F.lit("trou").alias("anomalie"), "flux", "cle", gap_text.alias("detail"), "zip_name")
    tails = ok.where(F.col("_tail")).select(
        F.lit("queue_inverifiable").alias("anomalie"), "flux", "cle", F.col("numero").alias("detail"), "zip_name"
    )
    return gaps.unionByName(tails).unionByName(bad)


RANKED_MEMBER = r"_([0-9]+)_([0-9]+)\.[^._]*$"


def member_ranks(members: Column) -> Column:
    """Array of (rank, total) structs of members named '..._rank_total.ext'."""
    ranked = F.filter(members, lambda m: m.rlike(RANKED_MEMBER))
    return F.transform(
        ranked,
        lambda m: F.struct(
            F.regexp_extract(m, RANKED_MEMBER, 1).cast("int").alias("rang"),
            F.regexp_extract(m, RANKED_MEMBER, 2).cast("int").alias("total"),
        ),
    )


def audit_archive_completeness(archives: DataFrame) -> DataFrame:
    """Multi-part deliveries whose ranks do not cover 1..total.

    For R151 the parts are separate archives grouped by (series key, number);
    for other feeds the parts are the members of one archive, checked inside
    the row with no shuffle.
    """
    a = archives.where(~F.col("flux").isin("F15", "R64", "R67"))
    single = a.where(F.col("flux") != "R151").select(
        "flux", F.col("zip_name").alias("groupe"), member_ranks(F.col("members")).alias("_rk")
    )
    single = single.select(
        "flux", "groupe",
        F.array_max(F.transform("_rk", lambda r: r["total"])).alias("total"),
        F.transform("_rk", lambda r: r["rang"]).alias("_ranks"),
    )
    single = single.select(
        "flux", "groupe", "total",
        F.size(F.array_distinct(F.filter("_ranks", lambda r: (r >= 1) & (r <= F.col("total"))))).alias("recus"),
    )
    r151 = parse_archive_names(archives.where(F.col("flux") == "R151")).where("reconnu")
    r151 = r151.groupBy("flux", F.concat_ws("|", "cle", "numero").alias("groupe")).agg(
        F.max(F.col("total").try_cast("int")).alias("total"), F.collect_set(F.col("rang").try_cast("int")).alias("_ranks")
    )
    r151 = r151.select(
        "flux", "groupe", "total",
        F.size(F.filter("_ranks", lambda r: (r >= 1) & (r <= F.col("total")))).alias("recus"),
    )
    both = single.unionByName(r151).where(F.col("total").isNotNull() & (F.col("recus") < F.col("total")))
    return both.select(
        "flux", "groupe", F.col("recus").cast("int").alias("recus"), F.col("total").cast("int").alias("total"),
        F.format_string("%s (%d/%d)", F.col("groupe"), F.col("recus"), F.col("total")).alias("detail"),
    )


def check_archives_before_relay(archives: DataFrame) -> DataFrame:
    """Archives to hold back: conflicting totals, a missing rank, an F15 without invoice."""
    rk = member_ranks(F.col("members"))
    totals = F.array_distinct(F.transform(rk, lambda r: r["total"]))
    ranks = F.transform(rk, lambda r: r["rang"])
    top = F.array_max(totals)
    missing = F.when(top >= 1, F.size(F.array_except(F.sequence(F.lit(1), top), ranks)) > 0).otherwise(F.lit(False))
    reasons = F.array(
        F.when(F.size(totals) > 1, F.lit("totaux_incoherents")),
        F.when((F.col("flux") != "R151") & missing, F.lit("rang_manquant")),
        F.when(
            (F.col("flux") == "F15") & ~F.exists("members", lambda m: m.endswith(F.lit("_FA.xml"))), F.lit("sans_fa")
        ),
    )
    return archives.select("zip_name", "flux", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("motif"))


def audit_contract_events(events: DataFrame) -> DataFrame:
    """Contract-event anomalies per contract."""
    ev = distinct_events(events.where(F.col("rsc").isNotNull()))
    per = ev.groupBy("rsc").agg(
        F.coalesce(F.bool_or(F.col("etat_contractuel") == "RESILIE"), F.lit(False)).alias("_res"),
        F.bool_or(is_exit("evenement_declencheur")).alias("_exit"),
        F.min(F.when(is_exit("evenement_declencheur"), F.col("date_evenement"))).alias("_first_exit"),
    )
    null_ts = F.lit(None).cast("timestamp")
    state = per.select(
        "rsc",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("_res") & ~F.col("_exit"), F.lit("resilie_sans_sortie")),
                    F.when(F.col("_exit") & ~F.col("_res"), F.lit("sortie_sans_resilie")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("anomalie"),
        null_ts.alias("instant"),
    )
    situ = ["formule_tarifaire_acheminement", "puissance_souscrite_kva", "niveau_ouverture_services", "segment_clientele"]
    coll = ev.groupBy("rsc", "date_evenement").agg(*[F.count_distinct(c).alias(f"_{i}") for i, c in enumerate(situ)])
    coll = coll.where(F.greatest(*[F.col(f"_{i}") for i in range(len(situ))]) > 1).select(
        "rsc", F.lit("collision").alias("anomalie"), F.col("date_evenement").alias("instant")
    )
    after = ev.join(per.select("rsc", "_first_exit"), "rsc").where(F.col("date_evenement") > F.col("_first_exit"))
    after = after.select("rsc", F.lit("apres_sortie").alias("anomalie"), F.col("date_evenement").alias("instant")).distinct()
    return state.unionByName(coll).unionByName(after)


def _rule(name: str, column: str, violated: Column):
    return name, column, violated


def feed_rules() -> dict[str, list]:
    """Row rules per feed table: (rule, column, violation predicate)."""
    def not_null(c):
        return _rule("non_null", c, F.col(c).isNull())

    def enum(c, values):
        return _rule("enumeration", c, F.col(c).isNotNull() & ~F.col(c).isin(*values))

    pdl_pattern = _rule("motif", "pdl", ~F.col("pdl").rlike(r"^[0-9]{14}$"))
    cal = F.col("id_calendrier_distributeur")
    idx = {r: F.col(f"index_{r}_kwh") for r in REGISTERS}
    missing_registers = (
        ((cal == "DI000001") & idx["base"].isNull())
        | ((cal == "DI000002") & (idx["hp"].isNull() | idx["hc"].isNull()))
        | ((cal == "DI000003") & (idx["hph"].isNull() | idx["hch"].isNull() | idx["hpb"].isNull() | idx["hcb"].isNull()))
    )
    return {
        "contract_events": [
            not_null("occurrence_id"), not_null("pdl"), not_null("date_evenement"), not_null("rsc"),
            not_null("formule_tarifaire_acheminement"), not_null("puissance_souscrite_kva"), pdl_pattern,
            enum("evenement_declencheur", [*ENTRY_CODES, *EXIT_CODES, "MCT", "MDCTR"]),
            enum("etat_contractuel", ["EN SERVICE", "RESILIE"]),
            enum("niveau_ouverture_services", ["0", "1", "2"]),
            _rule("plage", "puissance_souscrite_kva", F.col("puissance_souscrite_kva") <= 0),
        ],
        "periodic_readings": [
            not_null("date_releve"), pdl_pattern, enum("flux", ["R151", "R64"]),
            enum("id_calendrier_distributeur", ["DI000001", "DI000002", "DI000003"]),
            _rule("unite_wh", "unite", F.col("unite") != "kWh"),
            _rule("cadrans_calendrier", "id_calendrier_distributeur", missing_registers),
        ],
        "billed_energy": [
            pdl_pattern, enum("code_grille", ["D", "F"]), enum("code_nature", ["R", "E", "C"]),
            not_null("code_statut"), _rule("ordre_periode", "debut", F.col("debut") >= F.col("fin")),
        ],
        "network_invoice_lines": [
            pdl_pattern, not_null("rsc"), not_null("formule_tarifaire_acheminement"),
            enum("nature_ev", ["01", "02", "03"]), enum("unite", ["c.j", "kW.j", "kWh", "UNITE"]),
            _rule("ordre_periode", "date_debut", F.col("date_fin").isNotNull() & (F.col("date_debut") > F.col("date_fin"))),
        ],
        "case_milestones": [
            not_null("pdl"), not_null("prestation"), not_null("statut"),
            enum("origine", ["initiee", "recue"]), enum("statut", ["COURS", "CLOS"]),
        ],
    }


UNIQUE_KEYS = {"billed_energy": ["occurrence_id"], "case_milestones": ["affaire_id", "jalon_num", "file_name"]}


def validate_feed_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per table and rule, in one aggregation pass per table.

    Unique-key rules count the rows whose key occurs more than once.
    """
    parts = []
    for table, rules in feed_rules().items():
        df = tables[table]
        counts = df.agg(*[F.count_if(v).alias(f"_{i}") for i, (_, _, v) in enumerate(rules)])
        stack = F.explode(
            F.array(*[
                F.struct(F.lit(rule).alias("regle"), F.lit(col).alias("colonne"), F.col(f"_{i}").alias("nb_violations"))
                for i, (rule, col, _) in enumerate(rules)
            ])
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), stack.alias("_v")).select("table_name", "_v.*"))
        if table in UNIQUE_KEYS:
            key = UNIQUE_KEYS[table]
            dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_k")).agg(
                F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).cast("bigint").alias("nb_violations")
            )
            parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("cle_unique").alias("regle"),
                                    F.lit(",".join(key)).alias("colonne"), "nb_violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
