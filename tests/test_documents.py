"""Flattened documents against a brute-force reading with the standard XML and JSON parsers."""

from __future__ import annotations

import datetime as dt
import json
import os
import xml.etree.ElementTree as ET
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from wattflow.plans import jobs

REG = ["base", "hp", "hc", "hph", "hch", "hpb", "hcb"]
PARIS = ZoneInfo("Europe/Paris")


@pytest.fixture(scope="module")
def landed(data_root):
    docs = pd.read_parquet(os.path.join(data_root, "sf0.1", "feed_documents.parquet"))
    docs = docs.sort_values(["modification_date", "source_zip"]).groupby("file_name").tail(1)
    return docs


def _t(e):
    if e is None or e.text is None:
        return None
    s = e.text.strip()
    return s or None


def _parse(content):
    try:
        return ET.fromstring(content.encode("utf-8"))
    except ET.ParseError:
        return None


def _utc(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _spark_rows(df):
    rows = []
    for r in df.collect():
        d = r.asDict()
        for k, v in d.items():
            if isinstance(v, dt.datetime):
                d[k] = v.replace(tzinfo=None)
        rows.append(d)
    return rows


def _key(d):
    return tuple(sorted((k, str(v)) for k, v in d.items()))


def _as_utc_naive(spark, rows, column):
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    for r in rows:
        if r[column] is not None:
            r[column] = r[column].replace(tzinfo=zone).astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def test_flatten_c15(spark, data_root, landed):
    expected = []
    for _, doc in landed[landed.flux_type == "flux_C15"].iterrows():
        root = _parse(doc.content)
        if root is None:
            continue
        for i, prm in enumerate(root.findall("PRM"), start=1):
            sit = prm.find("Situation_Contractuelle")
            st = sit.find("Structure_Tarifaire") if sit is not None else None
            ev = prm.find("Evenement_Declencheur")
            row = {
                "occurrence_id": f"{doc.file_name}#{i}", "file_name": doc.file_name, "pdl": _t(prm.find("Id_PRM")),
                "rsc": _t(sit.find("Ref_Situation_Contractuelle")) if sit is not None else None,
                "date_evenement": _utc(_t(ev.find("Date_Evenement"))),
                "evenement_declencheur": _t(ev.find("Nature_Evenement")),
                "formule_tarifaire_acheminement": _t(st.find("Formule_Tarifaire_Acheminement")) if st is not None else None,
                "puissance_souscrite_kva": float(_t(st.find("Puissance_Souscrite"))) if st is not None else None,
                "niveau_ouverture_services": _t(prm.find("Niveau_Ouverture_Services")),
            }
            for side, code in (("avant_", "1"), ("apres_", "2")):
                vals = {r: None for r in REG}
                for dr in ev.iter("Donnees_Releve"):
                    if _t(dr.find("Code_Qualification")) != code:
                        continue
                    for c in dr.findall("Classe_Temporelle_Distributeur"):
                        reg = (_t(c.find("Id_Classe_Temporelle")) or "").lower()
                        if reg in vals and _t(c.find("Classe_Mesure")) == "1" and _t(c.find("Sens_Mesure")) == "0":
                            v = int(_t(c.find("Valeur")))
                            vals[reg] = v if vals[reg] is None else max(vals[reg], v)
                row.update({f"{side}index_{r}_kwh": vals[r] for r in REG})
            expected.append(row)
    got = _as_utc_naive(spark, _spark_rows(jobs.flatten_c15_documents(spark, os.path.join(data_root, "sf0.1"))), "date_evenement")
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


def test_flatten_r151(spark, data_root, landed):
    expected = []
    for _, doc in landed[landed.flux_type == "flux_R151"].iterrows():
        root = _parse(doc.content)
        if root is None:
            continue
        for i, prm in enumerate(root.findall("PRM"), start=1):
            for j, dr in enumerate(prm.findall("Donnees_Releve"), start=1):
                day = _t(dr.find("Date_Releve"))
                if day is None:
                    continue
                nxt = dt.date.fromisoformat(day) + dt.timedelta(days=1)
                vals = {r: None for r in REG}
                for c in dr.findall("Classe_Temporelle_Distributeur"):
                    reg = (_t(c.find("Id_Classe_Temporelle")) or "").lower()
                    if reg in vals:
                        v = int(int(_t(c.find("Valeur"))) / 1000)
                        vals[reg] = v if vals[reg] is None else max(vals[reg], v)
                expected.append({
                    "occurrence_id": f"{doc.file_name}#{i}#{j}", "pdl": _t(prm.find("Id_PRM")),
                    "date_releve": dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=PARIS).astimezone(dt.timezone.utc).replace(tzinfo=None),
                    "id_calendrier_distributeur": _t(dr.find("Id_Calendrier_Distributeur")),
                    "id_calendrier_fournisseur": _t(dr.find("Id_Calendrier_Fournisseur")),
                    **{f"index_{r}_kwh": vals[r] for r in REG},
                })
    got = _as_utc_naive(spark, _spark_rows(jobs.flatten_r151_documents(spark, os.path.join(data_root, "sf0.1"))), "date_releve")
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


def test_flatten_r64(spark, data_root, landed):
    per_doc = {}
    for _, doc in landed[landed.flux_type == "flux_R64"].iterrows():
        try:
            data = json.loads(doc.content)
        except json.JSONDecodeError:
            continue
        for m in data.get("mesures") or []:
            for c in m.get("contexte") or []:
                if c.get("etapeMetier") is None:
                    continue
                for g in c.get("grandeur") or []:
                    if g.get("grandeurMetier") != "CONS" or g.get("grandeurPhysique") != "EA":
                        continue
                    for k in g.get("calendrier") or []:
                        cal = k.get("idCalendrier")
                        if cal not in ("DI000001", "DI000002", "DI000003") and "distributeur" not in (k.get("libelleCalendrier") or "").lower():
                            continue
                        for t in k.get("classeTemporelle") or []:
                            reg = (t.get("idClasseTemporelle") or "").strip().lower()
                            if reg not in REG:
                                continue
                            for v in t.get("valeur") or []:
                                if v.get("iv") != 0:
                                    continue
                                key = (m.get("idPrm"), c.get("typeReleve"), _utc(v["d"]), doc.file_name)
                                rec = per_doc.setdefault(key, {"mod": doc.modification_date, "cal": None, **{r: None for r in REG}})
                                rec["cal"] = cal if rec["cal"] is None or (cal is not None and cal > rec["cal"]) else rec["cal"]
                                kwh = int(v["v"] / 1000)
                                rec[reg] = kwh if rec[reg] is None else max(rec[reg], kwh)
    best = {}
    for (pdl, typ, when, fname), rec in per_doc.items():
        cur = best.get((pdl, typ, when))
        if cur is None or (rec["mod"], fname) > (cur[0]["mod"], cur[1]):
            best[(pdl, typ, when)] = (rec, fname)
    expected = [
        {"pdl": p, "type_releve": t, "date_releve": w, "id_calendrier_distributeur": rec["cal"], "file_name": f,
         **{f"index_{r}_kwh": rec[r] for r in REG}}
        for (p, t, w), (rec, f) in best.items()
    ]
    got = _as_utc_naive(spark, _spark_rows(jobs.flatten_r64_documents(spark, os.path.join(data_root, "sf0.1"))), "date_releve")
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


def test_flatten_cases(spark, data_root, landed):
    best = {}
    for _, doc in landed[landed.flux_type == "flux_X12"].iterrows():
        root = _parse(doc.content)
        if root is None:
            continue
        for a in root.findall("affaire"):
            gen = a.find("donneesGenerales")
            statut = gen.find("statut")
            obj = a.find("demande/donneesGenerales/objet")
            for j in gen.findall("jalons/jalon"):
                etat = j.find("affaireEtat")
                row = {
                    "affaire_id": a.get("id"), "jalon_num": int(_t(j.find("num"))),
                    "jalon_date_heure": _utc(_t(j.find("dateHeure"))),
                    "affaire_etat": etat.get("code") if etat is not None else None,
                    "affaire_etat_libelle": _t(etat.find("libelle")) if etat is not None else None,
                    "statut": statut.get("code") if statut is not None else None,
                    "prestation": obj.get("code") if obj is not None else None,
                    "prestation_libelle": _t(obj.find("libelle")) if obj is not None else None,
                    "pdl": _t(gen.find("donneesPoint/id")), "segment": _t(gen.find("segment")), "origine": "initiee",
                }
                k = (row["affaire_id"], row["jalon_num"])
                rank = (doc.modification_date, doc.file_name)
                if k not in best or rank > best[k][0]:
                    best[k] = (rank, row)
    expected = [r for _, r in best.values()]
    got = _as_utc_naive(spark, _spark_rows(jobs.flatten_case_documents(spark, os.path.join(data_root, "sf0.1"))), "jalon_date_heure")
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


def test_landing_is_idempotent(spark, data_root):
    from wattflow.sources import documents

    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "feed_documents.parquet"))
    once = documents.land_documents(docs)
    twice = documents.land_documents(once.unionByName(docs))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == docs.select("file_name").distinct().count()
