-- uses: spine, history, subscriptions, readings, timeline, reconcile
SELECT order_id, line_id, rsc, pdl, categorie_produit, quantity, x_lisse, est_brouillon, qualite, num_compteur,
       quantite_reseau, a_facturer, a_supprimer
FROM reconciled_flags
