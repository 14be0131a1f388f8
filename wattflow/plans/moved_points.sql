-- uses: spine, history, subscriptions, readings, timeline, reconcile
SELECT order_id, line_id, pdl, rsc, categorie_produit
FROM reconciled_flags
WHERE pdl IN (SELECT pdl FROM reconciled_flags WHERE pdl IS NOT NULL AND rsc IS NOT NULL
              GROUP BY pdl HAVING count(DISTINCT rsc) > 1)
