SELECT occurrence_id, pdl, rsc, date_evenement, evenement_declencheur,
       CASE WHEN evenement_declencheur IN ('MES', 'PMES', 'CFNE') THEN 'entree' ELSE 'sortie' END AS mouvement
FROM (SELECT DISTINCT * FROM contract_events)
WHERE evenement_declencheur IN ('MES', 'PMES', 'CFNE', 'RES', 'CFNS')
