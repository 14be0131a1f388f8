WITH ev AS (
    SELECT rsc, date_evenement, occurrence_id,
           CASE WHEN evenement_declencheur IN ('RES', 'CFNS') THEN 'sorti'
                WHEN niveau_ouverture_services = '0' THEN 'non_communicant' ELSE 'communicant' END AS statut
    FROM (SELECT DISTINCT * FROM contract_events WHERE rsc IS NOT NULL)
),
steps AS (
    SELECT *, lag(statut) OVER (PARTITION BY rsc ORDER BY date_evenement, occurrence_id) AS avant FROM ev
)
SELECT year(timezone('Europe/Paris', date_evenement))::INTEGER AS annee,
       CASE WHEN statut = 'non_communicant' THEN 'entree' ELSE 'sortie' END AS mouvement, statut, count(*) AS nb
FROM steps
WHERE (statut = 'non_communicant') <> coalesce(avant = 'non_communicant', false)
GROUP BY ALL
