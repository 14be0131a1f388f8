"""Monthly measured energy against a brute-force pandas computation on the sf0.01 tables."""

from __future__ import annotations

import os
from zoneinfo import ZoneInfo

import pandas as pd

from wattflow.plans import jobs

REG = ["base", "hp", "hc", "hph", "hch", "hpb", "hcb"]


def _total(df, prefix):
    c = {r: df[f"{prefix}{r}_kwh"] for r in REG}
    four = c["hph"] + c["hch"] + c["hpb"] + c["hcb"]
    return c["base"].where(c["base"].notna(), (c["hp"] + c["hc"]).where((c["hp"] + c["hc"]).notna(), four)).astype(float)


def test_measured_months_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    r = pd.read_parquet(os.path.join(tables, "periodic_readings.parquet"))
    r = r[r.date_releve.notna() & (r.unite == "kWh") & r.flux.isin(["R151", "R64"])].copy()
    wall = r.date_releve.dt.tz_convert(ZoneInfo("Europe/Paris"))
    r = r[(wall.dt.hour == 0) & (wall.dt.minute == 0) & (wall.dt.second == 0)].copy()
    r["jour"] = wall[r.index].dt.date
    r["index_kwh"] = _total(r, "index_")
    r = r[r.index_kwh.notna()]
    r["_p"] = (r.flux != "R64").astype(int)
    idx = r.sort_values(["_p", "occurrence_id"]).groupby(["pdl", "jour"], as_index=False).first()[["pdl", "jour", "index_kwh"]]

    w = jobs.billed_energy_periods(spark, tables).toPandas()
    w = w[w.fin > w.debut].copy()
    w["total"] = _total(w, "energie_")
    w = w[w.total.notna()]
    lookup = idx.set_index(["pdl", "jour"]).index_kwh.to_dict()
    w["i0"] = [lookup.get((p, d)) for p, d in zip(w.pdl, w.debut)]
    w["i1"] = [lookup.get((p, d)) for p, d in zip(w.pdl, w.fin)]
    w = w[w.i0.notna() & w.i1.notna()]
    w["d"] = w.i1 - w.i0
    w["bad"] = (w.d < 0) | ((w.d - w.total).abs() > (0.3 * w.total.abs()).clip(lower=100.0))
    per = w.groupby("pdl").agg(n=("d", "size"), bad=("bad", "any"))
    good = set(per[(per.n >= 6) & ~per.bad].index)

    starts = idx[idx.pdl.isin(good) & (pd.to_datetime(idx.jour).dt.day == 1)].copy()
    starts["nxt"] = (pd.to_datetime(starts.jour) + pd.DateOffset(months=1)).dt.date
    look2 = starts.set_index(["pdl", "jour"]).index_kwh.to_dict()
    starts["next_kwh"] = [look2.get((p, d)) for p, d in zip(starts.pdl, starts.nxt)]
    starts = starts[starts.next_kwh.notna() & (starts.next_kwh >= starts.index_kwh)]
    want = sorted(
        (p, pd.Timestamp(d).strftime("%Y-%m"), round(n - i, 6))
        for p, d, i, n in zip(starts.pdl, starts.jour, starts.index_kwh, starts.next_kwh)
    )
    got = sorted((r["pdl"], r["mois_annee"], round(r["energie_kwh"], 6)) for r in jobs.measured_months(spark, tables).collect())
    assert got == want


def test_prebilling_checks_brute_force(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    o = pd.read_parquet(os.path.join(tables, "erp_orders.parquet"))
    o = o[(o.state == "sale") & o.x_pdl.notna() & (o.x_pdl.str.strip() != "")]
    lines = pd.read_parquet(os.path.join(tables, "erp_invoice_lines.parquet"))
    links = o[["name", "x_lisse", "invoice_ids"]].explode("invoice_ids").rename(
        columns={"invoice_ids": "move_id", "name": "order_name"}
    )
    links["move_id"] = links.move_id.astype("int64")
    ol = links.merge(lines, on="move_id")
    got = jobs.prebilling_checks(spark, tables).toPandas()

    def rows(kind):
        return got[got.controle == kind]

    assert sorted(rows("sans_rsc").order_name) == sorted(o[o.x_ref_situation_contractuelle.isna()].name)
    assert sorted(rows("sans_date_cfne").order_name) == sorted(o[o.x_date_cfne.isna()].name)
    states = o.x_invoicing_state.fillna("(non défini)").value_counts().to_dict()
    assert dict(zip(rows("etat_facturation").objet, rows("etat_facturation").nb)) == states
    drafts = ol[ol.move_state == "draft"]
    assert sorted(map(int, rows("facture_brouillon").objet)) == sorted(drafts[["order_name", "move_id"]].drop_duplicates().move_id)
    flat = ol[ol.x_lisse.fillna(False).astype(bool) & ol.categ_name.isin(["Base", "HP", "HC"]) & (ol.quantity == 1)]
    assert sorted(map(int, rows("lisse_quantite_1").objet)) == sorted(flat.id)
    fifth = pd.Timestamp("2026-01-05").date()
    misdated = drafts[drafts.invoice_date.isna() | (drafts.invoice_date != fifth)]
    assert sorted(map(int, rows("brouillon_mal_date").objet)) == sorted(misdated[["order_name", "move_id"]].drop_duplicates().move_id)


def test_validate_feed_rows_counts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = {(r["table_name"], r["regle"], r["colonne"]): r["nb_violations"] for r in jobs.validate_feed_rows(spark, tables).collect()}
    ce = pd.read_parquet(os.path.join(tables, "contract_events.parquet"))
    pr = pd.read_parquet(os.path.join(tables, "periodic_readings.parquet"))
    be = pd.read_parquet(os.path.join(tables, "billed_energy.parquet"))
    assert got[("contract_events", "non_null", "rsc")] == int(ce.rsc.isna().sum())
    assert got[("contract_events", "motif", "pdl")] == int((~ce.pdl.str.fullmatch(r"[0-9]{14}")).sum())
    assert got[("periodic_readings", "unite_wh", "unite")] == int((pr.unite != "kWh").sum())
    assert got[("periodic_readings", "non_null", "date_releve")] == int(pr.date_releve.isna().sum())
    assert got[("billed_energy", "ordre_periode", "debut")] == int((be.debut >= be.fin).sum())
    dup = be.groupby("occurrence_id").size()
    assert got[("billed_energy", "cle_unique", "occurrence_id")] == int(dup[dup > 1].sum())


def test_billing_export_hash_recomputed_in_python(spark, data_root):
    import datetime as dt
    import hashlib
    import json

    from wattflow.operators.export import EXPORT_COLUMNS

    paris = ZoneInfo("Europe/Paris")
    rows = jobs.billing_periods_export(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows

    def text(v):
        if v is None:
            return "∅"
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=dt.timezone.utc).astimezone(paris).isoformat()
        if isinstance(v, list):
            items = [{k: x for k, x in r.asDict().items() if x is not None} for r in v]
            return json.dumps(items, sort_keys=True, ensure_ascii=False)
        return str(v)

    for r in rows:
        raw = "␟".join(text(r[c]) for c in EXPORT_COLUMNS)
        assert r["source_hash"] == hashlib.sha256(raw.encode()).hexdigest()[:16]
