-- uses: billed
SELECT pdl, strftime(m, '%Y-%m') AS mois_annee,
       sum((total * jours / date_diff('day', debut, fin))::DECIMAL(38, 9))::DOUBLE AS energie_kwh
FROM window_months
GROUP BY 1, 2
