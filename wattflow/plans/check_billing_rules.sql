-- uses: spine, history, subscriptions, readings, timeline
WITH months AS (
    SELECT *, concat_ws('|', rsc, pdl, mois_annee) AS cle, count(*) OVER (PARTITION BY rsc, mois_annee) AS copies FROM monthly_billing
)
SELECT 'canonical_readings' AS table_name, releve_id AS cle, 'registre_manquant' AS regle
FROM readings
WHERE (id_calendrier_distributeur = 'DI000001' AND index_base_kwh IS NULL)
   OR (id_calendrier_distributeur = 'DI000002' AND (index_hp_kwh IS NULL OR index_hc_kwh IS NULL))
   OR (id_calendrier_distributeur = 'DI000003'
       AND (index_hph_kwh IS NULL OR index_hch_kwh IS NULL OR index_hpb_kwh IS NULL OR index_hcb_kwh IS NULL))
UNION ALL
SELECT 'monthly_billing', cle, 'energie_negative' FROM months WHERE energie_base_kwh < 0 OR energie_hp_kwh < 0 OR energie_hc_kwh < 0
UNION ALL
SELECT 'monthly_billing', cle, 'montant_negatif' FROM months WHERE turpe_fixe_eur < 0 OR turpe_variable_eur < 0
UNION ALL
SELECT 'monthly_billing', cle, 'bornes' FROM months WHERE debut >= fin
UNION ALL
SELECT 'monthly_billing', cle, 'nb_jours' FROM months
WHERE nb_jours <> date_diff('day', timezone('Europe/Paris', debut)::DATE, timezone('Europe/Paris', fin)::DATE)
UNION ALL
SELECT 'monthly_billing', cle, 'doublon' FROM months WHERE copies > 1
