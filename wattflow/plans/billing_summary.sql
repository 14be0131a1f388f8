-- uses: spine, history, subscriptions, readings, timeline, reconcile
SELECT count(DISTINCT pdl) AS nb_pdl, count_if(a_facturer) AS nb_a_facturer, count_if(a_supprimer) AS nb_a_supprimer
FROM reconciled_flags
