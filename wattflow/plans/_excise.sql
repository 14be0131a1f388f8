accise_rates AS (
    SELECT start, rate, lead(start) OVER (ORDER BY start) AS next_start
    FROM (SELECT DISTINCT start, rate FROM tax_rates WHERE tax = 'accise')
),
excise_lines AS (
    SELECT l.quantity, l.invoice_date, o.pdl, o.order_name
    FROM erp_invoice_lines l
    JOIN (SELECT name AS order_name, regexp_replace(x_pdl, '^\s+|\s+$', '', 'g') AS pdl, unnest(invoice_ids) AS move_id
          FROM erp_orders) o ON o.move_id = l.move_id
    WHERE l.categ_name IN ('Base', 'HP', 'HC') AND l.invoice_date IS NOT NULL AND o.pdl IS NOT NULL AND o.pdl <> ''
),
excise_months AS (
    SELECT pdl, strftime(date_trunc('month', invoice_date) - INTERVAL 1 MONTH, '%Y-%m') AS mois_annee,
           sum(quantity::DECIMAL(30, 6))::DOUBLE AS energie_kwh, min(order_name) AS order_name
    FROM excise_lines
    GROUP BY 1, 2
),
monthly_excise AS (
    SELECT e.pdl, e.mois_annee,
           substr(e.mois_annee, 1, 4) || '-T' || ((substr(e.mois_annee, 6, 2)::INTEGER - 1) // 3 + 1) AS trimestre,
           e.order_name, e.energie_kwh, r.rate AS taux_accise_eur_mwh,
           round_even(e.energie_kwh / 1000 * r.rate * 100, 0) / 100 AS accise_eur
    FROM excise_months e
    JOIN accise_rates r
      ON r.start <= timezone('Europe/Paris', (e.mois_annee || '-01')::TIMESTAMP)
     AND (r.next_start IS NULL OR timezone('Europe/Paris', (e.mois_annee || '-01')::TIMESTAMP) < r.next_start)
)
