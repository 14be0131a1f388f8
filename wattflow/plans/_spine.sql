ce_dist AS (
    SELECT DISTINCT * FROM contract_events
),
spine_events AS (
    SELECT * FROM ce_dist
    WHERE rsc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rsc, date_evenement, evenement_declencheur
        ORDER BY modification_date DESC, occurrence_id DESC) = 1
),
spine_spans AS (
    SELECT rsc, min(pdl) AS pdl,
           min(date_evenement) FILTER (WHERE evenement_declencheur IN ('MES', 'PMES', 'CFNE')) AS first_entry,
           max(date_evenement) FILTER (WHERE evenement_declencheur IN ('RES', 'CFNS')) AS last_exit
    FROM spine_events
    GROUP BY rsc
    HAVING first_entry IS NOT NULL
),
spine_months AS (
    SELECT rsc, pdl,
           unnest(generate_series(
               date_trunc('month', timezone('Europe/Paris', first_entry)) + INTERVAL 1 MONTH,
               date_trunc('month', timezone('Europe/Paris', coalesce(last_exit, timezone('Europe/Paris', TIMESTAMP '2026-01-01 00:00:00')))),
               INTERVAL 1 MONTH)) AS month_start
    FROM spine_spans
),
spine_rows AS (
    SELECT rsc, pdl, date_evenement, 'flux_C15' AS source, 'evenement' AS type_fait, evenement_declencheur,
           type_evenement, occurrence_id, false AS is_boundary,
           segment_clientele, etat_contractuel, puissance_souscrite_kva, formule_tarifaire_acheminement,
           type_compteur, num_compteur, categorie, ref_demandeur, id_affaire, niveau_ouverture_services,
           date_changement_niveau_ouverture_services
    FROM spine_events
    UNION ALL
    SELECT rsc, pdl, timezone('Europe/Paris', month_start), 'synthese_mensuelle', 'facturation', 'FACTURATION',
           'artificiel', NULL, true,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM spine_months
),
spine AS (
    SELECT rsc, pdl, date_evenement, source, type_fait, evenement_declencheur, type_evenement, occurrence_id, is_boundary,
           last_value(segment_clientele IGNORE NULLS) OVER w AS segment_clientele,
           last_value(etat_contractuel IGNORE NULLS) OVER w AS etat_contractuel,
           last_value(puissance_souscrite_kva IGNORE NULLS) OVER w AS puissance_souscrite_kva,
           last_value(formule_tarifaire_acheminement IGNORE NULLS) OVER w AS formule_tarifaire_acheminement,
           last_value(type_compteur IGNORE NULLS) OVER w AS type_compteur,
           last_value(num_compteur IGNORE NULLS) OVER w AS num_compteur,
           last_value(categorie IGNORE NULLS) OVER w AS categorie,
           last_value(ref_demandeur IGNORE NULLS) OVER w AS ref_demandeur,
           last_value(id_affaire IGNORE NULLS) OVER w AS id_affaire,
           last_value(niveau_ouverture_services IGNORE NULLS) OVER w AS niveau_ouverture_services,
           last_value(date_changement_niveau_ouverture_services IGNORE NULLS) OVER w AS date_changement_niveau_ouverture_services
    FROM spine_rows
    WINDOW w AS (PARTITION BY rsc ORDER BY date_evenement, is_boundary, occurrence_id NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
