SELECT DISTINCT pdl FROM (
    SELECT rsc, min(pdl) AS pdl, timezone('Europe/Paris', min(date_evenement))::DATE AS debut,
           timezone('Europe/Paris', min(date_evenement) FILTER (WHERE evenement_declencheur IN ('RES', 'CFNS')))::DATE AS fin
    FROM contract_events WHERE rsc IS NOT NULL GROUP BY rsc
)
WHERE debut <= DATE '2025-06-30' AND (fin IS NULL OR DATE '2025-06-30' < fin)
