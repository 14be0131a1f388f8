SELECT prev AS niveau_avant, niveau_ouverture_services AS niveau_apres, count(*) AS nb
FROM (
    SELECT *, lag(niveau_ouverture_services) OVER (PARTITION BY rsc ORDER BY date_evenement, occurrence_id) AS prev
    FROM (SELECT DISTINCT * FROM contract_events WHERE rsc IS NOT NULL AND niveau_ouverture_services IS NOT NULL)
)
WHERE prev IS NOT NULL AND prev <> niveau_ouverture_services
GROUP BY 1, 2
