-- uses: billed
WITH r AS (
    SELECT pdl, flux, occurrence_id, timezone('Europe/Paris', date_releve) AS wall,
           coalesce(index_base_kwh, index_hp_kwh + index_hc_kwh,
                    index_hph_kwh + index_hch_kwh + index_hpb_kwh + index_hcb_kwh)::DOUBLE AS index_kwh
    FROM periodic_readings
    WHERE date_releve IS NOT NULL AND unite = 'kWh' AND flux IN ('R151', 'R64')
),
idx AS (
    SELECT pdl, wall::DATE AS jour, index_kwh
    FROM r
    WHERE hour(wall) = 0 AND minute(wall) = 0 AND second(wall) = 0 AND index_kwh IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pdl, wall::DATE
                               ORDER BY CASE WHEN flux = 'R64' THEN 0 ELSE 1 END, occurrence_id) = 1
),
checked AS (
    SELECT w.pdl, b.index_kwh - a.index_kwh AS d, w.total
    FROM billed_totals w
    JOIN idx a ON a.pdl = w.pdl AND a.jour = w.debut
    JOIN idx b ON b.pdl = w.pdl AND b.jour = w.fin
    WHERE w.fin > w.debut AND w.total IS NOT NULL
),
good AS (
    SELECT pdl FROM checked GROUP BY pdl
    HAVING count(*) >= 6 AND NOT bool_or(d < 0 OR abs(d - total) > greatest(100.0, 0.3 * abs(total)))
),
starts AS (
    SELECT * FROM idx WHERE day(jour) = 1 AND pdl IN (SELECT pdl FROM good)
),
truth AS (
    SELECT s.pdl, strftime(s.jour, '%Y-%m') AS mois_annee, n.index_kwh - s.index_kwh AS energie_kwh
    FROM starts s
    JOIN starts n ON n.pdl = s.pdl AND n.jour = (s.jour + INTERVAL 1 MONTH)::DATE
    WHERE n.index_kwh >= s.index_kwh
),
by_month AS (SELECT pdl, substr(mois_annee, 6, 2)::INTEGER AS k, energie_kwh FROM truth),
totals AS (SELECT k, sum(energie_kwh) AS tot FROM by_month GROUP BY k),
own AS (SELECT pdl, k, sum(energie_kwh) AS own FROM by_month GROUP BY pdl, k),
points AS (SELECT DISTINCT pdl FROM window_months),
weights AS (
    SELECT p.pdl, g.k, greatest(coalesce(t.tot, 0) - coalesce(o.own, 0), 0) AS w
    FROM points p CROSS JOIN range(1, 13) g(k)
    LEFT JOIN totals t ON t.k = g.k
    LEFT JOIN own o ON o.pdl = p.pdl AND o.k = g.k
),
weighted AS (
    SELECT wm.*, wt.w / wm.dim * wm.jours AS poids
    FROM window_months wm JOIN weights wt ON wt.pdl = wm.pdl AND wt.k = month(wm.m)
),
normed AS (SELECT *, sum(poids) OVER (PARTITION BY pdl, debut, fin) AS den FROM weighted)
SELECT pdl, strftime(m, '%Y-%m') AS mois_annee, sum((total * poids / den)::DECIMAL(38, 9))::DOUBLE AS energie_kwh
FROM normed
WHERE den > 0
GROUP BY 1, 2
