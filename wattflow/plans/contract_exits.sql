SELECT rsc, evenement_declencheur, timezone('Europe/Paris', date_evenement)::DATE AS date_sortie
FROM contract_events
WHERE rsc IS NOT NULL AND evenement_declencheur IN ('RES', 'CFNS')
QUALIFY row_number() OVER (PARTITION BY rsc ORDER BY date_evenement, evenement_declencheur) = 1
