history AS (
    SELECT *,
           (puissance_souscrite_kva IS NOT NULL AND avant_puissance_souscrite IS NOT NULL
                AND puissance_souscrite_kva <> avant_puissance_souscrite) AS p_changed,
           (formule_tarifaire_acheminement IS NOT NULL AND avant_fta IS NOT NULL
                AND formule_tarifaire_acheminement <> avant_fta) AS fta_changed
    FROM (
        SELECT *,
               lag(puissance_souscrite_kva) OVER w AS avant_puissance_souscrite,
               lag(formule_tarifaire_acheminement) OVER w AS avant_fta
        FROM spine
        WHERE date_evenement <= timezone('Europe/Paris', TIMESTAMP '2026-01-01 00:00:00')
        WINDOW w AS (PARTITION BY rsc ORDER BY date_evenement, is_boundary, occurrence_id NULLS FIRST)
    )
),
change_points AS (
    SELECT rsc, pdl, date_evenement, evenement_declencheur, puissance_souscrite_kva, formule_tarifaire_acheminement,
           avant_puissance_souscrite, avant_fta, is_boundary, occurrence_id,
           (p_changed OR fta_changed OR evenement_declencheur IN ('MES', 'PMES', 'CFNE', 'RES', 'CFNS') OR is_boundary)
               AS impacte_abonnement,
           concat_ws(', ',
               CASE WHEN p_changed THEN printf('P: %s → %s', avant_puissance_souscrite::VARCHAR, puissance_souscrite_kva::VARCHAR) END,
               CASE WHEN fta_changed THEN printf('FTA: %s → %s', avant_fta, formule_tarifaire_acheminement) END
           ) AS resume_modification
    FROM history
)
