-- uses: billed
SELECT pdl, strftime(m, '%Y-%m') AS mois_annee, sum((total * poids / den)::DECIMAL(38, 9))::DOUBLE AS energie_kwh
FROM (
    SELECT *, sum(poids) OVER (PARTITION BY pdl, debut, fin) AS den
    FROM (
        SELECT *, [1.4, 1.3, 1.15, 0.95, 0.8, 0.7, 0.65, 0.65, 0.75, 0.95, 1.2, 1.4][month(m)] / dim * jours AS poids
        FROM window_months
    )
)
GROUP BY 1, 2
