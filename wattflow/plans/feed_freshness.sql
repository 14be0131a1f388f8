SELECT 'contract_events' AS table_name, count(*) AS nb_lignes,
       strftime(timezone('Europe/Paris', max(date_evenement)), '%Y-%m-%d') AS derniere_date FROM contract_events
UNION ALL
SELECT 'periodic_readings', count(*), strftime(timezone('Europe/Paris', max(date_releve)), '%Y-%m-%d') FROM periodic_readings
UNION ALL
SELECT 'billed_energy', count(*), strftime(max(fin), '%Y-%m-%d') FROM billed_energy
UNION ALL
SELECT 'network_invoice_lines', count(*), strftime(max(date_facture), '%Y-%m-%d') FROM network_invoice_lines
UNION ALL
SELECT 'case_milestones', count(*), strftime(timezone('Europe/Paris', max(jalon_date_heure)), '%Y-%m-%d') FROM case_milestones
