"""Landed feed documents: upsert on file name, parse with partial schemas, flatten.

A landed document is one row (file_name, modification_date, source_zip,
flux_type, content).  Parsing uses Spark's own XML and JSON readers with a
partial schema per feed, declared with every container as an array; malformed
documents are kept as a status instead of failing the job.  Flattening
explodes the nested arrays and pivots tariff registers inside each row, so the
only shuffles are the final "latest delivery wins" picks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.functions.civil import civil_midnight
from wattflow.functions.codes import REGISTERS

DOCUMENT_COLUMNS = ["file_name", "modification_date", "source_zip", "flux_type", "content"]


def land_documents(docs: DataFrame) -> DataFrame:
    """One row per file name: the latest delivery, ties to the greatest source zip.

    Idempotent: landing the output again together with the same input returns
    the same rows.  The pick is an aggregation with a map-side partial step.
    """
    best = docs.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.max(F.struct("modification_date", "source_zip", "flux_type", "content")).alias("_d")
    )
    return best.select("file_name", *[F.col(f"_d.{c}").alias(c) for c in DOCUMENT_COLUMNS[1:]])


def _text(c: Column) -> Column:
    """Trimmed text leaf; empty text is null."""
    t = F.trim(c)
    return F.when(t != "", t)


def _instant(c: Column) -> Column:
    """Instant of an ISO date-time carrying its own offset."""
    return F.try_to_timestamp(_text(c))


C15_SCHEMA = (
    "PRM array<struct<Id_PRM:string, Segment_Clientele:string, Niveau_Ouverture_Services:string,"
    " Date_Changement_Niveau_Ouverture_Services:string, Num_Depannage:string, Date_Derniere_Modification_FTA:string,"
    " Situation_Contractuelle:array<struct<Etat_Contractuel:string, Ref_Situation_Contractuelle:string,"
    "  Titulaire_Contrat:array<struct<Categorie:string>>,"
    "  Structure_Tarifaire:array<struct<Puissance_Souscrite:string, Formule_Tarifaire_Acheminement:string>>>>,"
    " Dispositif_De_Comptage:array<struct<Compteur:array<struct<Type:string, Num_Serie:string>>>>,"
    " Evenement_Declencheur:array<struct<Nature_Evenement:string, Type_Evenement:string, Date_Evenement:string,"
    "  Ref_Demandeur:string, Id_Affaire:string, Releves:array<struct<Donnees_Releve:array<struct<Code_Qualification:string,"
    "   Date_Releve:string, Nature_Index:string, Id_Calendrier_Distributeur:string, Id_Calendrier:string,"
    "   Classe_Temporelle_Distributeur:array<struct<Id_Classe_Temporelle:string, Classe_Mesure:string,"
    "    Sens_Mesure:string, Valeur:string>>>>>>>>>>, _corrupt_record string"
)

R151_SCHEMA = (
    "En_Tete_Flux array<struct<Unite_Mesure_Index:string>>,"
    " PRM array<struct<Id_PRM:string, Donnees_Releve:array<struct<Date_Releve:string,"
    "  Id_Calendrier_Fournisseur:string, Id_Calendrier_Distributeur:string, Id_Affaire:string,"
    "  Classe_Temporelle_Distributeur:array<struct<Id_Classe_Temporelle:string, Valeur:string>>>>>>,"
    " _corrupt_record string"
)

R64_SCHEMA = (
    "header struct<idDemande:string, codeFlux:string>,"
    " mesures array<struct<idPrm:string, contexte:array<struct<etapeMetier:string, contexteReleve:string,"
    "  typeReleve:string, grandeur:array<struct<grandeurMetier:string, grandeurPhysique:string, unite:string,"
    "   calendrier:array<struct<idCalendrier:string, libelleCalendrier:string,"
    "    classeTemporelle:array<struct<idClasseTemporelle:string,"
    "     valeur:array<struct<d:string, v:long, iv:long>>>>>>>>>>>>,"
    " _corrupt_record string"
)

CASES_SCHEMA = (
    "affaire array<struct<_id:string, donneesGenerales:array<struct<segment:string,"
    " statut:array<struct<_code:string>>, donneesPoint:array<struct<id:string>>,"
    " jalons:array<struct<jalon:array<struct<num:string, dateHeure:string,"
    "  affaireEtat:array<struct<_code:string, libelle:string>>>>>>>>,"
    " demande:array<struct<donneesGenerales:array<struct<objet:array<struct<_code:string, libelle:string>>>>>>>>,"
    " _corrupt_record string"
)

R67_SCHEMA = (
    "header struct<idDemande:string, codeFlux:string>,"
    " mesures array<struct<idPrm:string, periode:struct<dateDebut:string, dateFin:string>,"
    "  contexte:array<struct<etapeMetier:string, idMotifReleve:string,"
    "   grandeur:array<struct<grandeurMetier:string, grandeurPhysique:string, unite:string,"
    "    calendrier:array<struct<codeGrille:string, codeCalendrier:string,"
    "     classeTemporelle:array<struct<idClasseTemporelle:string,"
    "      quantite:array<struct<quantite:double, dbtMesure:string, finMesure:string, codeNature:string,"
    "       codeStatut:string, dateCreation:string>>>>>>>>>>>>,"
    " _corrupt_record string"
)

F15_SCHEMA = (
    "En_Tete_Flux array<struct<Identifiant_Flux:string>>,"
    " Rappel_En_Tete array<struct<Num_Facture:string, Date_Facture:string>>,"
    " Donnees_Valorisation array<struct<Type_Facturation:string,"
    "  Donnees_PRM:array<struct<Id_PRM:string, Ref_Situation_Contractuelle:string, Type_Compteur:string>>,"
    "  Groupe_Valorise:array<struct<Nature_EV:string, Element_Valorise:array<struct<Id_EV:string, Libelle_EV:string,"
    "   Taux_TVA_Applicable:string, Formule_Tarifaire_Acheminement:string, Unite_Quantite:string, Prix_Unitaire:string,"
    "   Quantite:string, Montant_HT:string, Date_Debut:string, Date_Fin:string>>>>>>,"
    " _corrupt_record string"
)

C12_SCHEMA = (
    "Contrat array<struct<PRM:array<struct<Identifiant:string, Type_Evenement:array<struct<Date_Evenement:string,"
    " Alimentation:array<struct<Alimentation_Principale:array<struct<Domaine_De_Tension:string>>>>,"
    " Situation_Contractuelle:array<struct<Date_Debut:string, Date_Fin:string, Profil:string,"
    "  Synthese_Contractuelle:array<struct<Date_De_Premiere_Mise_En_Service:string>>,"
    "  Evenement:array<struct<Nature_Evenement:array<string>, Numero_Affaire:string>>,"
    "  Utilisateur_Reseau:array<struct<Personne_Morale:array<struct<Raison_Sociale:string, Code_APE:string>>>>,"
    "  Option_Tarifaire_TURPE_Souscrite:array<struct<Option_Tarifaire_TURPE:array<struct<Libelle:string>>,"
    "   Classe_Temporelle_TURPE_Souscrite:array<struct<Libelle:string, Puissance_Souscrite:string>>>>>>>>>>>>,"
    " _corrupt_record string"
)

R15_SCHEMA = (
    "En_Tete_Flux array<struct<Unite_Mesure_Index:string>>,"
    " PRM array<struct<Id_PRM:string, Donnees_Releve:array<struct<Date_Releve:string, Id_Calendrier_Distributeur:string,"
    "  Id_Affaire:string, Id_Releve:string, Nature_Index:string, Id_Calendrier:string, Ref_Situation_Contractuelle:string,"
    "  Type_Compteur:string, Motif_Releve:string, Ref_Demandeur:string, Statut_Releve:string,"
    "  Autoconsommation_Collective:string,"
    "  Classe_Temporelle_Distributeur:array<struct<Id_Classe_Temporelle:string, Classe_Mesure:string,"
    "   Sens_Mesure:string, Valeur:string>>, Classe_Temporelle:array<struct<Id_Classe_Temporelle:string,"
    "   Classe_Mesure:string, Sens_Mesure:string, Valeur:string>>>>>>,"
    " _corrupt_record string"
)

F12_SCHEMA = (
    "Rappel_En_Tete array<struct<Num_Facture:string, Date_Facture:string>>,"
    " Sous_Lot array<struct<Num_Sous_Lot:string, Type_Facturation:string, Motif_Rectif:string, Id_PRM:string,"
    "  Type_PRM:string, Code_Segmentation_ERDF:string, Puissance_Ponderee:string, Autoproducteur:string,"
    "  Tarif_Souscrit:string, Element_Valorise:array<struct<Id_EV:string, Libelle_EV:string, Code_Recapitulatif:string,"
    "   CSPE_Applicable:string, Taux_TVA_Applicable:string, Code_Debit_Credit:string,"
    "   Acheminement:array<struct<Date_Debut:string, Date_Fin:string, Unite_Quantite:string, Quantite:string,"
    "    Prix_Unitaire:string, Montant_HT:string>>>>>>,"
    " _corrupt_record string"
)

FEED_SCHEMAS = {
    "flux_C15": ("xml", C15_SCHEMA),
    "flux_R151": ("xml", R151_SCHEMA),
    "flux_R64": ("json", R64_SCHEMA),
    "flux_X12": ("xml", CASES_SCHEMA),
    "flux_X13": ("xml", CASES_SCHEMA),
    "flux_R67": ("json", R67_SCHEMA),
    "flux_F15": ("xml", F15_SCHEMA),
    "flux_C12": ("xml", C12_SCHEMA),
    "flux_R15": ("xml", R15_SCHEMA),
    "flux_F12": ("xml", F12_SCHEMA),
}

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def parse_documents(docs: DataFrame, flux_type: str) -> DataFrame:
    """Documents of one feed with their parsed value `doc` and a `parse_ok` flag.

    The value comes out of a generator, so that the optimizer does not repeat
    the parsing in every expression that reads a part of it.
    """
    kind, schema = FEED_SCHEMAS[flux_type]
    d = docs.where(F.col("flux_type") == flux_type)
    parsed = (F.from_xml if kind == "xml" else F.from_json)(F.col("content"), schema, _PARSE_OPTIONS)
    d = d.select(*[c for c in DOCUMENT_COLUMNS if c != "content"], F.explode(F.array(parsed)).alias("doc"))
    ok = F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
    return d.withColumn("parse_ok", ok)


def parse_report(docs: DataFrame) -> DataFrame:
    """Per feed type: documents, parsed and malformed counts, in one pass over the documents."""
    ok = None
    for flux_type, (kind, schema) in FEED_SCHEMAS.items():
        parsed = (F.from_xml if kind == "xml" else F.from_json)(F.col("content"), schema, _PARSE_OPTIONS)
        good = F.get(F.transform(F.array(parsed), lambda p: p.isNotNull() & p["_corrupt_record"].isNull()), 0)
        ok = F.when(F.col("flux_type") == flux_type, good) if ok is None else ok.when(F.col("flux_type") == flux_type, good)
    d = docs.where(F.col("flux_type").isin(*FEED_SCHEMAS)).select("flux_type", ok.alias("parse_ok"))
    return d.groupBy("flux_type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("parse_ok").alias("parses"),
        F.count_if(~F.col("parse_ok")).alias("malformes"),
    )


def _register_value(classes: Column, register: str, value, keep=None) -> Column:
    """Largest value of the classes whose id matches a register, case-insensitively."""
    def match(c):
        cond = F.lower(F.trim(c["Id_Classe_Temporelle"])) == register
        return cond if keep is None else cond & keep(c)

    return F.array_max(F.transform(F.filter(classes, match), value))


def _whole_kwh(c: Column) -> Column:
    t = _text(c)
    return F.coalesce(t.try_cast("bigint"), t.try_cast("double").cast("bigint"))


def flatten_c15(docs: DataFrame) -> DataFrame:
    """One row per PRM of landed C15 documents, in the contract-events layout.

    The situation comes from the first situation, tariff structure, meter and
    event; readings with Code_Qualification 1 fill the `avant_` side and 2 the
    `apres_` side, counting only classes with Classe_Mesure 1 and Sens_Mesure 0.
    """
    d = parse_documents(docs, "flux_C15").where("parse_ok")
    prm = d.select("file_name", "modification_date", F.posexplode("doc.PRM").alias("_pos", "p"))
    situation = F.get(F.col("p.Situation_Contractuelle"), 0)
    structure = F.get(situation["Structure_Tarifaire"], 0)
    holder = F.get(situation["Titulaire_Contrat"], 0)
    meter = F.get(F.get(F.col("p.Dispositif_De_Comptage"), 0)["Compteur"], 0)
    ev = F.get(F.col("p.Evenement_Declencheur"), 0)
    readings = F.flatten(F.transform(ev["Releves"], lambda r: r["Donnees_Releve"]))

    def chosen(code: str) -> Column:
        return F.filter(readings, lambda r: _text(r["Code_Qualification"]) == code)

    def side(code: str, register: str) -> Column:
        classes = F.flatten(F.transform(chosen(code), lambda r: r["Classe_Temporelle_Distributeur"]))
        counted = F.filter(
            classes, lambda c: (_text(c["Classe_Mesure"]) == "1") & (_text(c["Sens_Mesure"]) == "0")
        )
        return _register_value(counted, register, lambda c: _whole_kwh(c["Valeur"]))

    def side_field(code: str, field: str) -> Column:
        return _text(F.get(chosen(code), 0)[field])

    sides = []
    for prefix, code in (("avant_", "1"), ("apres_", "2")):
        sides += [
            _instant(F.get(chosen(code), 0)["Date_Releve"]).alias(f"{prefix}date_releve"),
            side_field(code, "Nature_Index").alias(f"{prefix}nature_index"),
            side_field(code, "Id_Calendrier_Distributeur").alias(f"{prefix}id_calendrier_distributeur"),
            side_field(code, "Id_Calendrier").alias(f"{prefix}id_calendrier_fournisseur"),
            *[side(code, r).alias(f"{prefix}index_{r}_kwh") for r in REGISTERS],
        ]
    return prm.select(
        F.concat(F.col("file_name"), F.lit("#"), (F.col("_pos") + 1).cast("string")).alias("occurrence_id"),
        "file_name",
        "modification_date",
        _text(F.col("p.Id_PRM")).alias("pdl"),
        _text(situation["Ref_Situation_Contractuelle"]).alias("rsc"),
        _instant(ev["Date_Evenement"]).alias("date_evenement"),
        _text(ev["Nature_Evenement"]).alias("evenement_declencheur"),
        _text(ev["Type_Evenement"]).alias("type_evenement"),
        _text(F.col("p.Segment_Clientele")).alias("segment_clientele"),
        _text(situation["Etat_Contractuel"]).alias("etat_contractuel"),
        _text(structure["Puissance_Souscrite"]).try_cast("double").alias("puissance_souscrite_kva"),
        _text(structure["Formule_Tarifaire_Acheminement"]).alias("formule_tarifaire_acheminement"),
        _text(meter["Type"]).alias("type_compteur"),
        _text(meter["Num_Serie"]).alias("num_compteur"),
        _text(holder["Categorie"]).alias("categorie"),
        _text(ev["Ref_Demandeur"]).alias("ref_demandeur"),
        _text(ev["Id_Affaire"]).alias("id_affaire"),
        _text(F.col("p.Niveau_Ouverture_Services")).alias("niveau_ouverture_services"),
        F.try_to_date(_text(F.col("p.Date_Changement_Niveau_Ouverture_Services"))).alias(
            "date_changement_niveau_ouverture_services"
        ),
        _text(F.col("p.Num_Depannage")).alias("num_depannage"),
        F.try_to_date(_text(F.col("p.Date_Derniere_Modification_FTA"))).alias("date_derniere_modification_fta"),
        *sides,
        F.lit("kWh").alias("unite"),
    )


def _wh_to_kwh(wh: Column) -> Column:
    """Wh to kWh, truncated toward zero."""
    return ((wh - wh % 1000) / 1000).cast("bigint")


def flatten_r151(docs: DataFrame) -> DataFrame:
    """One daily reading per Donnees_Releve, dated at the civil midnight ending day J."""
    d = parse_documents(docs, "flux_R151").where("parse_ok")
    prm = d.select("file_name", F.posexplode("doc.PRM").alias("_p", "p"))
    rd = prm.select("file_name", "_p", F.col("p.Id_PRM").alias("_pdl"), F.posexplode("p.Donnees_Releve").alias("_r", "r"))
    day = F.try_to_date(_text(F.col("r.Date_Releve")))
    rd = rd.where(day.isNotNull())
    classes = F.col("r.Classe_Temporelle_Distributeur")
    return rd.select(
        F.format_string("%s#%d#%d", F.col("file_name"), F.col("_p") + 1, F.col("_r") + 1).alias("occurrence_id"),
        _text(F.col("_pdl")).alias("pdl"),
        civil_midnight(F.date_add(day, 1)).alias("date_releve"),
        _text(F.col("r.Id_Calendrier_Distributeur")).alias("id_calendrier_distributeur"),
        _text(F.col("r.Id_Calendrier_Fournisseur")).alias("id_calendrier_fournisseur"),
        *[
            _register_value(classes, r, lambda c: _wh_to_kwh(_whole_kwh(c["Valeur"]))).alias(f"index_{r}_kwh")
            for r in REGISTERS
        ],
    )


def flatten_r64(docs: DataFrame) -> DataFrame:
    """One index reading per (pdl, type_releve, instant), latest delivery winning."""
    d = parse_documents(docs, "flux_R64").where("parse_ok")
    m = d.select("file_name", "modification_date", F.explode("doc.mesures").alias("m"))
    c = m.select("file_name", "modification_date", F.col("m.idPrm").alias("pdl"), F.explode("m.contexte").alias("c"))
    c = c.where(F.col("c.etapeMetier").isNotNull())
    g = c.select("file_name", "modification_date", "pdl", F.col("c.typeReleve").alias("type_releve"),
                 F.explode("c.grandeur").alias("g"))
    g = g.where((F.col("g.grandeurMetier") == "CONS") & (F.col("g.grandeurPhysique") == "EA"))
    k = g.select("file_name", "modification_date", "pdl", "type_releve", F.explode("g.calendrier").alias("k"))
    k = k.where(
        F.col("k.idCalendrier").isin("DI000001", "DI000002", "DI000003")
        | F.lower(F.col("k.libelleCalendrier")).contains("distributeur")
    )
    t = k.select("file_name", "modification_date", "pdl", "type_releve", F.col("k.idCalendrier").alias("cal"),
                 F.explode("k.classeTemporelle").alias("t"))
    t = t.withColumn("reg", F.lower(F.trim(F.col("t.idClasseTemporelle")))).where(F.col("reg").isin(*REGISTERS))
    v = t.select("file_name", "modification_date", "pdl", "type_releve", "cal", "reg", F.explode("t.valeur").alias("v"))
    v = v.where(F.col("v.iv") == 0).select(
        "file_name", "modification_date", "pdl", "type_releve", "cal", "reg",
        _instant(F.col("v.d")).alias("date_releve"), F.expr("v.v div 1000").alias("kwh"),
    )
    per_doc = v.groupBy("pdl", "type_releve", "date_releve", "file_name", "modification_date").agg(
        F.max("cal").alias("id_calendrier_distributeur"),
        *[F.max(F.when(F.col("reg") == r, F.col("kwh"))).alias(f"index_{r}_kwh") for r in REGISTERS],
    )
    cols = ["file_name", "id_calendrier_distributeur", *[f"index_{r}_kwh" for r in REGISTERS]]
    best = per_doc.groupBy("pdl", "type_releve", "date_releve").agg(
        F.max(F.struct("modification_date", *cols)).alias("_b")
    )
    return best.select("pdl", "type_releve", "date_releve", *[F.col(f"_b.{c}").alias(c) for c in cols])


def flatten_cases(docs: DataFrame, flux_type: str = "flux_X12") -> DataFrame:
    """One row per case milestone, latest snapshot winning per (affaire_id, jalon_num)."""
    origine = "initiee" if flux_type == "flux_X12" else "recue"
    d = parse_documents(docs, flux_type).where("parse_ok")
    a = d.select("file_name", "modification_date", F.explode("doc.affaire").alias("a"))
    gen = F.get(F.col("a.donneesGenerales"), 0)
    obj = F.get(F.get(F.get(F.col("a.demande"), 0)["donneesGenerales"], 0)["objet"], 0)
    j = a.select(
        "file_name", "modification_date",
        _text(F.col("a._id")).alias("affaire_id"),
        _text(gen["segment"]).alias("segment"),
        _text(F.get(gen["statut"], 0)["_code"]).alias("statut"),
        _text(F.get(gen["donneesPoint"], 0)["id"]).alias("pdl"),
        _text(obj["_code"]).alias("prestation"),
        _text(obj["libelle"]).alias("prestation_libelle"),
        F.explode(F.flatten(F.transform(gen["jalons"], lambda x: x["jalon"]))).alias("j"),
    )
    etat = F.get(F.col("j.affaireEtat"), 0)
    rows = j.select(
        "file_name", "modification_date", "affaire_id",
        _text(F.col("j.num")).try_cast("int").alias("jalon_num"),
        _instant(F.col("j.dateHeure")).alias("jalon_date_heure"),
        _text(etat["_code"]).alias("affaire_etat"),
        _text(etat["libelle"]).alias("affaire_etat_libelle"),
        "statut", "prestation", "prestation_libelle", "pdl", "segment",
    )
    cols = ["jalon_date_heure", "affaire_etat", "affaire_etat_libelle", "statut", "prestation", "prestation_libelle", "pdl", "segment"]
    best = rows.groupBy("affaire_id", "jalon_num").agg(F.max(F.struct("modification_date", "file_name", *cols)).alias("_b"))
    return best.select("affaire_id", "jalon_num", *[F.col(f"_b.{c}").alias(c) for c in cols], F.lit(origine).alias("origine"))


def _grid_rank(grid: Column, calendar: Column) -> Column:
    return (
        F.when((grid == "D") & (calendar == "DI000003"), 0)
        .when((grid == "D") & (calendar == "DI000001"), 1)
        .when(grid == "D", 2)
        .otherwise(3)
    )


def flatten_r67(docs: DataFrame) -> DataFrame:
    """Billed energy per (pdl, debut, fin) from R67 JSON documents.

    All contexts of consumed active energy (CONS/EA) are read; quantities in Wh
    become kWh floored (negative corrections stay negative), those in kWh are
    only floored.  Per period the best grid wins (D with DI000003, D with
    DI000001, other D, then the rest), then the latest delivery.  Registers of
    one document, period and grid stay together: each takes its latest
    creation, and the row takes nature and status from the latest of all.
    """
    d = parse_documents(docs, "flux_R67").where("parse_ok")
    m = d.select("file_name", "modification_date", F.explode("doc.mesures").alias("m"))
    c = m.select("file_name", "modification_date", F.col("m.idPrm").alias("pdl"), F.explode("m.contexte").alias("c"))
    g = c.select("file_name", "modification_date", "pdl", F.explode("c.grandeur").alias("g")).where(
        (F.col("g.grandeurMetier") == "CONS") & (F.col("g.grandeurPhysique") == "EA")
    )
    k = g.select("file_name", "modification_date", "pdl", F.col("g.unite").alias("unite"), F.explode("g.calendrier").alias("k"))
    t = k.select(
        "file_name", "modification_date", "pdl", "unite", F.col("k.codeGrille").alias("code_grille"),
        F.col("k.codeCalendrier").alias("code_calendrier"), F.explode("k.classeTemporelle").alias("t"),
    )
    t = t.withColumn("reg", F.lower(F.trim(F.col("t.idClasseTemporelle")))).where(F.col("reg").isin(*REGISTERS))
    q = t.select(
        "file_name", "modification_date", "pdl", "unite", "code_grille", "code_calendrier", "reg", F.explode("t.quantite").alias("q")
    ).select(
        "file_name", "modification_date", "pdl", "code_grille", "code_calendrier", "reg",
        F.try_to_date(F.col("q.dbtMesure")).alias("debut"),
        F.try_to_date(F.col("q.finMesure")).alias("fin"),
        F.col("q.codeNature").alias("code_nature"),
        F.col("q.codeStatut").alias("code_statut"),
        _instant(F.col("q.dateCreation")).alias("date_creation"),
        F.floor(F.when(F.lower("unite") == "kwh", F.col("q.quantite")).otherwise(F.col("q.quantite") / 1000)).cast("bigint").alias("kwh"),
    )
    key = ["pdl", "debut", "fin", "code_grille", "code_calendrier", "file_name", "modification_date"]
    latest = F.max(F.struct("date_creation", "code_nature", "code_statut"))
    per_doc = q.groupBy(*key).agg(
        latest.alias("_l"),
        *[F.max(F.when(F.col("reg") == r, F.struct("date_creation", "kwh")))["kwh"].alias(f"energie_{r}_kwh") for r in REGISTERS],
    ).select("*", "_l.*")
    cols = ["code_grille", "code_calendrier", "code_nature", "code_statut", "file_name",
            *[f"energie_{r}_kwh" for r in REGISTERS]]
    best = per_doc.groupBy("pdl", "debut", "fin").agg(
        F.max(F.struct((-_grid_rank(F.col("code_grille"), F.col("code_calendrier"))).alias("_r"),
                       "modification_date", "date_creation", *cols)).alias("_b")
    )
    return best.select(
        "pdl", "debut", "fin", *[F.col(f"_b.{c}").alias(c) for c in ["date_creation", "modification_date", *cols]]
    )


def flatten_f15(docs: DataFrame) -> DataFrame:
    """One row per priced element of F15 network invoices, with the invoice header."""
    d = parse_documents(docs, "flux_F15").where("parse_ok")
    head = F.get(F.col("doc.Rappel_En_Tete"), 0)
    v = d.select(
        "file_name", head["Num_Facture"].alias("_num"), head["Date_Facture"].alias("_date"),
        F.explode("doc.Donnees_Valorisation").alias("v"),
    )
    prm = F.get(F.col("v.Donnees_PRM"), 0)
    gv = v.select(
        "file_name", "_num", "_date", F.col("v.Type_Facturation").alias("_type"), prm.alias("_prm"),
        F.explode("v.Groupe_Valorise").alias("g"),
    )
    e = gv.select("file_name", "_num", "_date", "_type", "_prm", F.col("g.Nature_EV").alias("_nature"),
                  F.explode("g.Element_Valorise").alias("e"))
    return e.select(
        _text(F.col("_num")).alias("num_facture"),
        F.try_to_date(_text(F.col("_date"))).alias("date_facture"),
        _text(F.col("_type")).alias("type_facturation"),
        _text(F.col("_prm.Id_PRM")).alias("pdl"),
        _text(F.col("_prm.Ref_Situation_Contractuelle")).alias("rsc"),
        _text(F.col("_prm.Type_Compteur")).alias("type_compteur"),
        _text(F.col("_nature")).alias("nature_ev"),
        _text(F.col("e.Id_EV")).alias("id_ev"),
        _text(F.col("e.Libelle_EV")).alias("libelle_ev"),
        _text(F.col("e.Taux_TVA_Applicable")).alias("taux_tva_applicable"),
        _text(F.col("e.Formule_Tarifaire_Acheminement")).alias("formule_tarifaire_acheminement"),
        _text(F.col("e.Unite_Quantite")).alias("unite"),
        _text(F.col("e.Prix_Unitaire")).try_cast("double").alias("prix_unitaire"),
        _text(F.col("e.Quantite")).try_cast("double").alias("quantite"),
        _text(F.col("e.Montant_HT")).try_cast("double").alias("montant_ht"),
        F.try_to_date(_text(F.col("e.Date_Debut"))).alias("date_debut"),
        F.try_to_date(_text(F.col("e.Date_Fin"))).alias("date_fin"),
        "file_name",
    )


# Subscribed-power labels of large-site contracts and the register each one
# fills; HPE and HCE are the summer peak/off-peak names of hpb and hcb.
C12_POWER_LABELS = {"BASE": "base", "HP": "hp", "HC": "hc", "HPH": "hph", "HCH": "hch", "HPB": "hpb", "HCB": "hcb", "HPE": "hpb", "HCE": "hcb"}


def flatten_c12(docs: DataFrame) -> DataFrame:
    """One row per PRM of each contract of C12 documents, with its first event and situation.

    Subscribed powers are pivoted by time-class label into the seven
    registers; other labels (high-voltage classes) are dropped.
    """
    d = parse_documents(docs, "flux_C12").where("parse_ok")
    prms = F.flatten(F.filter(F.col("doc.Contrat.PRM"), lambda p: p.isNotNull()))
    c = d.select("file_name", F.posexplode(prms).alias("_pos", "prm"))
    prm = F.col("prm")
    ev = F.get(prm["Type_Evenement"], 0)
    sit = F.get(ev["Situation_Contractuelle"], 0)
    option = F.get(sit["Option_Tarifaire_TURPE_Souscrite"], 0)
    classes = option["Classe_Temporelle_TURPE_Souscrite"]
    person = F.get(F.get(sit["Utilisateur_Reseau"], 0)["Personne_Morale"], 0)
    event = F.get(sit["Evenement"], 0)

    def power(register: str) -> Column:
        labels = [k for k, v in C12_POWER_LABELS.items() if v == register]
        matching = F.filter(classes, lambda k: F.upper(F.trim(k["Libelle"])).isin(*labels))
        return F.array_max(F.transform(matching, lambda k: _text(k["Puissance_Souscrite"]).try_cast("double")))

    return c.select(
        F.concat(F.col("file_name"), F.lit("#"), (F.col("_pos") + 1).cast("string")).alias("occurrence_id"),
        _text(prm["Identifiant"]).alias("pdl"),
        _instant(ev["Date_Evenement"]).alias("date_evenement"),
        _text(F.get(F.get(ev["Alimentation"], 0)["Alimentation_Principale"], 0)["Domaine_De_Tension"]).alias("domaine_tension"),
        F.try_to_date(_text(sit["Date_Debut"])).alias("date_debut"),
        F.try_to_date(_text(sit["Date_Fin"])).alias("date_fin"),
        _text(sit["Profil"]).alias("profil"),
        F.try_to_date(_text(F.get(sit["Synthese_Contractuelle"], 0)["Date_De_Premiere_Mise_En_Service"])).alias("date_mise_en_service"),
        _text(F.get(event["Nature_Evenement"], 0)).alias("nature_evenement"),
        _text(event["Numero_Affaire"]).alias("numero_affaire"),
        _text(person["Raison_Sociale"]).alias("raison_sociale"),
        _text(person["Code_APE"]).alias("code_ape"),
        _text(F.get(option["Option_Tarifaire_TURPE"], 0)["Libelle"]).alias("option_tarifaire"),
        *[power(r).alias(f"puissance_souscrite_{r}_kva") for r in ("base", "hp", "hc", "hph", "hch", "hpb", "hcb")],
    )


# Measurement classes of self-consumption readings and the family each one
# feeds: 3 self-produced, 4 other-produced, 5 self-consumed, 6 surplus.
SELF_CONSUMPTION_CLASSES = {"3": "autoproduite", "4": "alloproduite", "5": "autoconsommee", "6": "surplus"}


def flatten_r15(docs: DataFrame, self_consumption: bool = False) -> DataFrame:
    """One row per cyclic reading of R15 documents, with its native reading id.

    Indexes count classes with Classe_Mesure 1 and Sens_Mesure 0, in kWh as
    delivered.  With `self_consumption`, classes 3 to 6 add the four families
    `ea_<family>_index_<register>_kwh`.
    """
    d = parse_documents(docs, "flux_R15").where("parse_ok")
    p = d.select("file_name", F.posexplode("doc.PRM").alias("_p", "p"))
    r = p.select("file_name", "_p", F.col("p.Id_PRM").alias("_pdl"), F.posexplode("p.Donnees_Releve").alias("_r", "r"))
    classes = F.col("r.Classe_Temporelle_Distributeur")

    def index(register: str, measure: str, sens: str | None) -> Column:
        keep = (lambda c: (_text(c["Classe_Mesure"]) == measure) & (_text(c["Sens_Mesure"]) == sens)) if sens else (
            lambda c: _text(c["Classe_Mesure"]) == measure
        )
        return _register_value(classes, register, lambda c: _whole_kwh(c["Valeur"]), keep)

    extra = []
    if self_consumption:
        extra = [
            index(reg, measure, None).alias(f"ea_{family}_index_{reg}_kwh")
            for measure, family in SELF_CONSUMPTION_CLASSES.items()
            for reg in REGISTERS
        ]
    return r.select(
        F.format_string("%s#%d#%d", F.col("file_name"), F.col("_p") + 1, F.col("_r") + 1).alias("occurrence_id"),
        _text(F.col("r.Id_Releve")).alias("id_releve"),
        _text(F.col("_pdl")).alias("pdl"),
        _instant(F.col("r.Date_Releve")).alias("date_releve"),
        _text(F.col("r.Nature_Index")).alias("nature_index"),
        _text(F.col("r.Id_Calendrier_Distributeur")).alias("id_calendrier_distributeur"),
        _text(F.col("r.Id_Calendrier")).alias("id_calendrier_fournisseur"),
        _text(F.col("r.Ref_Situation_Contractuelle")).alias("rsc"),
        _text(F.col("r.Type_Compteur")).alias("type_compteur"),
        _text(F.col("r.Motif_Releve")).alias("motif_releve"),
        _text(F.col("r.Statut_Releve")).alias("statut_releve"),
        _text(F.col("r.Id_Affaire")).alias("id_affaire"),
        *[index(reg, "1", "0").alias(f"index_{reg}_kwh") for reg in REGISTERS],
        F.lit("kWh").alias("unite"),
        *extra,
    )


def _delivered_readings(docs: DataFrame) -> DataFrame:
    """Every reading `r` of R15 documents with its delivery, its place in the document, its point and its instant."""
    d = parse_documents(docs, "flux_R15").where("parse_ok")
    p = d.select("file_name", "modification_date", F.posexplode("doc.PRM").alias("_p", "p"))
    r = p.select("file_name", "modification_date", "_p", _text(F.col("p.Id_PRM")).alias("pdl"), F.posexplode("p.Donnees_Releve").alias("_r", "r"))
    place = F.struct(F.col("_p").alias("point"), F.col("_r").alias("reading")).alias("place")
    return r.select("file_name", "modification_date", place, "pdl", _instant(F.col("r.Date_Releve")).alias("date_releve"), "r")


def self_consumption_readings(docs: DataFrame) -> DataFrame:
    """Readings of R15 documents that have an index of a self-consumption family, one column per family and register."""
    classes = F.col("r.Classe_Temporelle_Distributeur")
    families = F.filter(classes, lambda c: _text(c["Classe_Mesure"]).isin(*SELF_CONSUMPTION_CLASSES) & F.lower(F.trim(c["Id_Classe_Temporelle"])).isin(*REGISTERS))
    return _delivered_readings(docs).where(F.size(families) > 0).select(
        "file_name", "modification_date", "place", "pdl", "date_releve",
        *[
            _register_value(classes, reg, lambda c: _whole_kwh(c["Valeur"]), lambda c, m=measure: _text(c["Classe_Mesure"]) == m).alias(f"{family}_{reg}_kwh")
            for measure, family in SELF_CONSUMPTION_CLASSES.items()
            for reg in REGISTERS
        ],
    )


def supplier_readings(docs: DataFrame) -> DataFrame:
    """Readings of R15 documents with the indexes of the supplier's calendar, and their place in the document.

    Most readings taken on site carry only this calendar's indexes.
    """
    consumed = F.filter("r.Classe_Temporelle", lambda c: (_text(c["Classe_Mesure"]) == "1") & (_text(c["Sens_Mesure"]) == "0"))
    return _delivered_readings(docs).select(
        "file_name", "modification_date", "place", "pdl", "date_releve",
        _text(F.col("r.Motif_Releve")).alias("motif_releve"), _text(F.col("r.Nature_Index")).alias("nature_index"),
        *[_register_value(consumed, reg, lambda c: _whole_kwh(c["Valeur"])).alias(f"index_{reg}_kwh") for reg in REGISTERS],
    )


def flatten_f12(docs: DataFrame) -> DataFrame:
    """One row per priced element of F12 (large-site) invoices, amounts from the first routing block."""
    d = parse_documents(docs, "flux_F12").where("parse_ok")
    head = F.get(F.col("doc.Rappel_En_Tete"), 0)
    lot = d.select("file_name", head.alias("_h"), F.explode("doc.Sous_Lot").alias("l"))
    e = lot.select("file_name", "_h", "l", F.explode("l.Element_Valorise").alias("e"))
    a = F.get(F.col("e.Acheminement"), 0)
    return e.select(
        _text(F.col("_h.Num_Facture")).alias("num_facture"),
        F.try_to_date(_text(F.col("_h.Date_Facture"))).alias("date_facture"),
        _text(F.col("l.Num_Sous_Lot")).alias("num_sous_lot"),
        _text(F.col("l.Type_Facturation")).alias("type_facturation"),
        _text(F.col("l.Id_PRM")).alias("pdl"),
        _text(F.col("l.Tarif_Souscrit")).alias("tarif_souscrit"),
        _text(F.col("e.Id_EV")).alias("id_ev"),
        _text(F.col("e.Libelle_EV")).alias("libelle_ev"),
        _text(F.col("e.Taux_TVA_Applicable")).alias("taux_tva_applicable"),
        _text(F.col("e.Code_Debit_Credit")).alias("code_debit_credit"),
        F.try_to_date(_text(a["Date_Debut"])).alias("date_debut"),
        F.try_to_date(_text(a["Date_Fin"])).alias("date_fin"),
        _text(a["Unite_Quantite"]).alias("unite"),
        _text(a["Quantite"]).try_cast("double").alias("quantite"),
        _text(a["Prix_Unitaire"]).try_cast("double").alias("prix_unitaire"),
        _text(a["Montant_HT"]).try_cast("double").alias("montant_ht"),
        "file_name",
    )


def flatten_invoices(docs: DataFrame) -> DataFrame:
    """Priced elements of F12 and F15 invoices in one table; `flux` tells them apart, fields that one feed lacks are null."""
    small, large = flatten_f15(docs).withColumn("flux", F.lit("F15")), flatten_f12(docs).withColumn("flux", F.lit("F12"))
    return small.unionByName(large, allowMissingColumns=True)
