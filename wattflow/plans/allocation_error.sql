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
estimates AS (
    SELECT pdl, strftime(m, '%Y-%m') AS mois_annee,
           sum((total * jours / date_diff('day', debut, fin))::DECIMAL(38, 9))::DOUBLE AS energie_kwh
    FROM window_months
    GROUP BY 1, 2
),
covered AS (
    SELECT pdl, strftime(jour, '%Y-%m') AS mois_annee
    FROM (SELECT DISTINCT pdl, unnest(generate_series(debut::TIMESTAMP, fin::TIMESTAMP - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS jour
          FROM billed_totals WHERE fin > debut AND total IS NOT NULL)
    GROUP BY pdl, strftime(jour, '%Y-%m')
    HAVING count(*) = day(last_day(min(jour)))
),
errors AS (
    SELECT e.mois_annee AS periode, e.energie_kwh - t.energie_kwh AS err, abs(e.energie_kwh - t.energie_kwh) AS abs_err,
           CASE WHEN t.energie_kwh <> 0 THEN abs(e.energie_kwh - t.energie_kwh) / abs(t.energie_kwh) END AS rel
    FROM estimates e JOIN truth t USING (pdl, mois_annee) JOIN covered USING (pdl, mois_annee)
)
SELECT periode, count(*) AS nb, avg(abs_err) AS mae_kwh, avg(err) AS biais_kwh,
       quantile_cont(abs_err, 0.5) AS p50_kwh, quantile_cont(abs_err, 0.9) AS p90_kwh,
       quantile_cont(rel, 0.5) AS p50_relatif, quantile_cont(rel, 0.9) AS p90_relatif
FROM errors
GROUP BY periode
