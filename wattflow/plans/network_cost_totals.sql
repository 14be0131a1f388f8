-- uses: spine, history, subscriptions, readings, timeline, taxes
SELECT mois_annee,
       round_even(sum(turpe_fixe_eur::DECIMAL(30, 6))::DOUBLE * 100, 0) / 100 AS turpe_fixe_eur,
       round_even(sum(turpe_variable_eur::DECIMAL(30, 6))::DOUBLE * 100, 0) / 100 AS turpe_variable_eur,
       round_even(sum(cta_eur::DECIMAL(30, 6))::DOUBLE * 100, 0) / 100 AS cta_eur,
       count(*) AS nb_lignes
FROM cta_all
GROUP BY mois_annee
