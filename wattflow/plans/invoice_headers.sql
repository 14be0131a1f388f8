-- uses: spine, history, subscriptions, readings, timeline, reconcile
SELECT DISTINCT r.move_id, r.rsc, r.pdl, m.debut, m.fin, r.num_compteur,
       coalesce(m.turpe_fixe_eur, 0) + coalesce(m.turpe_variable_eur, 0) AS turpe_eur
FROM reconciled_flags r
JOIN (SELECT * FROM monthly_billing WHERE mois_annee = '2025-12') m ON m.rsc = r.rsc
