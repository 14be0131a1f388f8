-- uses: spine, history, subscriptions, readings, timeline, reconcile
SELECT line_id, min(quantite_reseau) AS quantity
FROM reconciled_flags
WHERE quantite_reseau IS NOT NULL AND NOT coalesce(x_lisse, false)
GROUP BY line_id
