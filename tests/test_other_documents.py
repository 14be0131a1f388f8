"""C12, R15 and F12 flattening on small documents written here (made-up points and invoices)."""

from __future__ import annotations

import datetime as dt

from wattflow.sources import documents

WHEN = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

C12 = """<?xml version="1.0" encoding="UTF-8"?>
<C12><Contrat><PRM><Identifiant>30000000000001</Identifiant><Type_Evenement>
<Date_Evenement>2025-02-01T00:00:00+01:00</Date_Evenement>
<Alimentation><Alimentation_Principale><Domaine_De_Tension>BTSUP</Domaine_De_Tension></Alimentation_Principale></Alimentation>
<Situation_Contractuelle><Date_Debut>2025-02-01</Date_Debut><Profil>ENT1</Profil>
<Evenement><Nature_Evenement>MCT</Nature_Evenement><Numero_Affaire>A1</Numero_Affaire></Evenement>
<Utilisateur_Reseau><Personne_Morale><Raison_Sociale>Made-up SARL</Raison_Sociale><Code_APE>1234Z</Code_APE></Personne_Morale></Utilisateur_Reseau>
<Option_Tarifaire_TURPE_Souscrite><Option_Tarifaire_TURPE><Libelle>BTSUPCU</Libelle></Option_Tarifaire_TURPE>
<Classe_Temporelle_TURPE_Souscrite><Libelle>HPH</Libelle><Puissance_Souscrite>40</Puissance_Souscrite></Classe_Temporelle_TURPE_Souscrite>
<Classe_Temporelle_TURPE_Souscrite><Libelle>HCH</Libelle><Puissance_Souscrite>50</Puissance_Souscrite></Classe_Temporelle_TURPE_Souscrite>
<Classe_Temporelle_TURPE_Souscrite><Libelle>HPE</Libelle><Puissance_Souscrite>60</Puissance_Souscrite></Classe_Temporelle_TURPE_Souscrite>
<Classe_Temporelle_TURPE_Souscrite><Libelle>HCE</Libelle><Puissance_Souscrite>70</Puissance_Souscrite></Classe_Temporelle_TURPE_Souscrite>
<Classe_Temporelle_TURPE_Souscrite><Libelle>P</Libelle><Puissance_Souscrite>99</Puissance_Souscrite></Classe_Temporelle_TURPE_Souscrite>
</Option_Tarifaire_TURPE_Souscrite></Situation_Contractuelle></Type_Evenement></PRM></Contrat></C12>"""

R15 = """<?xml version="1.0" encoding="UTF-8"?>
<R15><En_Tete_Flux><Unite_Mesure_Index>kWh</Unite_Mesure_Index></En_Tete_Flux>
<PRM><Id_PRM>12345678901234</Id_PRM><Donnees_Releve><Date_Releve>2025-02-03T00:00:00+01:00</Date_Releve>
<Id_Releve>R-1</Id_Releve><Nature_Index>REEL</Nature_Index><Id_Calendrier_Distributeur>DI000002</Id_Calendrier_Distributeur>
<Ref_Situation_Contractuelle>0000000001</Ref_Situation_Contractuelle><Motif_Releve>CYCL</Motif_Releve>
<Classe_Temporelle_Distributeur><Id_Classe_Temporelle>HP</Id_Classe_Temporelle><Classe_Mesure>1</Classe_Mesure><Sens_Mesure>0</Sens_Mesure><Valeur>1200</Valeur></Classe_Temporelle_Distributeur>
<Classe_Temporelle_Distributeur><Id_Classe_Temporelle>HC</Id_Classe_Temporelle><Classe_Mesure>1</Classe_Mesure><Sens_Mesure>0</Sens_Mesure><Valeur>800</Valeur></Classe_Temporelle_Distributeur>
<Classe_Temporelle_Distributeur><Id_Classe_Temporelle>HP</Id_Classe_Temporelle><Classe_Mesure>1</Classe_Mesure><Sens_Mesure>1</Sens_Mesure><Valeur>5</Valeur></Classe_Temporelle_Distributeur>
<Classe_Temporelle_Distributeur><Id_Classe_Temporelle>HP</Id_Classe_Temporelle><Classe_Mesure>6</Classe_Mesure><Sens_Mesure>1</Sens_Mesure><Valeur>42</Valeur></Classe_Temporelle_Distributeur>
</Donnees_Releve></PRM></R15>"""

F12 = """<?xml version="1.0" encoding="UTF-8"?>
<F12><Rappel_En_Tete><Num_Facture>G0001</Num_Facture><Date_Facture>2025-03-05</Date_Facture></Rappel_En_Tete>
<Sous_Lot><Num_Sous_Lot>1</Num_Sous_Lot><Type_Facturation>CYCL</Type_Facturation><Id_PRM>30000000000001</Id_PRM>
<Element_Valorise><Id_EV>E1</Id_EV><Libelle_EV>Energie HPH</Libelle_EV>
<Acheminement><Date_Debut>2025-02-01</Date_Debut><Date_Fin>2025-03-01</Date_Fin><Unite_Quantite>kWh</Unite_Quantite>
<Quantite>1000</Quantite><Prix_Unitaire>0.05</Prix_Unitaire><Montant_HT>50.0</Montant_HT></Acheminement></Element_Valorise>
</Sous_Lot></F12>"""


def docs(spark, flux_type, content):
    return spark.createDataFrame(
        [("doc1.xml", WHEN, "zip1.zip", flux_type, content)],
        "file_name string, modification_date timestamp, source_zip string, flux_type string, content string",
    )


def test_c12_powers_pivoted(spark):
    row = documents.flatten_c12(docs(spark, "flux_C12", C12)).first()
    assert (row["pdl"], row["option_tarifaire"], row["raison_sociale"]) == ("30000000000001", "BTSUPCU", "Made-up SARL")
    assert [row[f"puissance_souscrite_{r}_kva"] for r in ("hph", "hch", "hpb", "hcb")] == [40.0, 50.0, 60.0, 70.0]


def test_r15_counts_class_1_direction_0_and_self_consumption(spark):
    row = documents.flatten_r15(docs(spark, "flux_R15", R15), self_consumption=True).first()
    assert (row["occurrence_id"], row["id_releve"], row["index_hp_kwh"], row["index_hc_kwh"]) == ("doc1.xml#1#1", "R-1", 1200, 800)
    assert row["ea_surplus_index_hp_kwh"] == 42 and row["ea_autoproduite_index_hp_kwh"] is None


def test_f12_elements(spark):
    row = documents.flatten_f12(docs(spark, "flux_F12", F12)).first()
    assert (row["num_facture"], row["pdl"], row["quantite"], row["montant_ht"]) == ("G0001", "30000000000001", 1000.0, 50.0)


def test_truncated_document_is_malformed(spark):
    bad = docs(spark, "flux_C12", C12[:300])
    assert documents.flatten_c12(bad).count() == 0
    assert documents.parse_documents(bad, "flux_C12").first()["parse_ok"] is False


def test_c12_keeps_every_point_of_a_contract(spark):
    begin, end = C12.index("<PRM>"), C12.index("</PRM>") + len("</PRM>")
    second = C12[begin:end].replace("30000000000001", "30000000000002")
    rows = documents.flatten_c12(docs(spark, "flux_C12", C12[:end] + second + C12[end:])).collect()
    assert sorted(r.pdl for r in rows) == ["30000000000001", "30000000000002"]
    assert len({r.occurrence_id for r in rows}) == 2


def test_invoices_of_both_feeds_share_one_table(spark):
    rows = documents.flatten_invoices(docs(spark, "flux_F12", F12)).collect()
    assert [(r["flux"], r["num_facture"], r["montant_ht"], r["rsc"]) for r in rows] == [("F12", "G0001", 50.0, None)]
