WITH o AS (
    SELECT id AS order_id, regexp_replace(x_pdl, '^\s+|\s+$', '', 'g') AS pdl, date_order FROM erp_orders WHERE x_pdl IS NOT NULL
),
firsts AS (
    SELECT regexp_replace(pdl, '^\s+|\s+$', '', 'g') AS pdl, rsc, min(date_evenement) AS first_ev
    FROM contract_events WHERE rsc IS NOT NULL GROUP BY 1, 2
),
picked AS (
    SELECT o.order_id, o.pdl, f.rsc,
           abs(epoch_us(o.date_order) - epoch_us(f.first_ev)) / 86400000000.0 AS ecart_jours
    FROM o LEFT JOIN firsts f USING (pdl)
    QUALIFY row_number() OVER (PARTITION BY o.order_id
                               ORDER BY abs(epoch_us(o.date_order) - epoch_us(f.first_ev)) NULLS LAST, f.first_ev, f.rsc) = 1
)
SELECT order_id, pdl, rsc, CASE WHEN rsc IS NULL THEN NULL ELSE ecart_jours END AS ecart_jours,
       coalesce(rsc IS NOT NULL AND count(*) OVER (PARTITION BY rsc) > 1, false) AS partage
FROM picked
