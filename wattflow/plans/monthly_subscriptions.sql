-- uses: spine, history, subscriptions
SELECT rsc, pdl, mois_annee, debut, fin, nb_jours, puissance_moyenne_kva, fta, turpe_fixe_eur,
       nb_sous_periodes_abo, has_changement, memo_puissance
FROM monthly_subscriptions
