cta_rates AS (
    SELECT start, rate, lead(start) OVER (ORDER BY start) AS next_start
    FROM (SELECT DISTINCT start, rate FROM tax_rates WHERE tax = 'cta')
),
order_names AS (
    SELECT regexp_replace(x_pdl, '^\s+|\s+$', '', 'g') AS pdl, min(name) AS order_name
    FROM erp_orders
    WHERE x_pdl IS NOT NULL AND regexp_replace(x_pdl, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
),
cta_all AS (
    SELECT m.*, r.rate AS taux_cta_pct,
           strftime(timezone('Europe/Paris', m.debut), '%Y') || '-T' || quarter(timezone('Europe/Paris', m.debut)) AS trimestre,
           round_even(m.turpe_fixe_eur * r.rate / 100 * 100, 0) / 100 AS cta_eur
    FROM monthly_billing m
    JOIN cta_rates r ON r.start <= m.debut AND (r.next_start IS NULL OR m.debut < r.next_start)
),
monthly_cta AS (
    SELECT c.*, o.order_name FROM cta_all c JOIN order_names o USING (pdl)
)
