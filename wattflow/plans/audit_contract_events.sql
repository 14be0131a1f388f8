WITH ev AS (SELECT DISTINCT * FROM contract_events WHERE rsc IS NOT NULL),
per AS (
    SELECT rsc, coalesce(bool_or(etat_contractuel = 'RESILIE'), false) AS res, bool_or(evenement_declencheur IN ('RES', 'CFNS')) AS ex,
           min(date_evenement) FILTER (WHERE evenement_declencheur IN ('RES', 'CFNS')) AS first_exit
    FROM ev GROUP BY rsc
)
SELECT rsc, 'resilie_sans_sortie' AS anomalie, NULL::TIMESTAMPTZ AS instant FROM per WHERE res AND NOT ex
UNION ALL
SELECT rsc, 'sortie_sans_resilie', NULL::TIMESTAMPTZ FROM per WHERE ex AND NOT coalesce(res, false)
UNION ALL
SELECT rsc, 'collision', date_evenement FROM ev GROUP BY rsc, date_evenement
HAVING count(DISTINCT formule_tarifaire_acheminement) > 1 OR count(DISTINCT puissance_souscrite_kva) > 1
    OR count(DISTINCT niveau_ouverture_services) > 1 OR count(DISTINCT segment_clientele) > 1
UNION ALL
SELECT DISTINCT ev.rsc, 'apres_sortie', ev.date_evenement FROM ev JOIN per USING (rsc) WHERE ev.date_evenement > per.first_exit
