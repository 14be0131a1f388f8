-- uses: spine, history, subscriptions, readings, timeline, reconcile
SELECT r.order_id, r.line_id, r.rsc, f.premier_evenement
FROM reconciled_flags r
JOIN (SELECT rsc, min(date_evenement) AS premier_evenement FROM contract_events WHERE rsc IS NOT NULL GROUP BY rsc) f
  ON f.rsc = r.rsc
WHERE r.est_brouillon AND r.qualite IS NULL
  AND f.premier_evenement > timezone('Europe/Paris', TIMESTAMP '2026-01-01 00:00:00')
