-- uses: spine, history, subscriptions
SELECT rsc, pdl, debut, fin, nb_jours, mois_annee, fta, puissance_souscrite_kva, turpe_fixe_eur FROM fixed_charge
