-- uses: spine, history, subscriptions, readings, timeline
WITH invoiced AS (
    SELECT rsc, mois_annee, registre, sum(quantity::DECIMAL(30, 6))::DOUBLE AS provision_kwh
    FROM (
        SELECT DISTINCT o.x_ref_situation_contractuelle AS rsc, l.id, strftime(l.invoice_date - INTERVAL 1 MONTH, '%Y-%m') AS mois_annee,
               lower(l.categ_name) AS registre, l.quantity
        FROM (SELECT *, unnest(invoice_ids) AS move FROM erp_orders WHERE state = 'sale' AND x_lisse) o
        JOIN erp_invoice_lines l ON l.move_id = o.move
        WHERE o.x_ref_situation_contractuelle IS NOT NULL AND l.move_state = 'posted' AND l.invoice_date IS NOT NULL
          AND l.categ_name IN ('Base', 'HP', 'HC')
    )
    GROUP BY ALL
),
metered AS (
    SELECT rsc, mois_annee, bool_or(qualite = 'incalculable') AS unknown, sum(energie_base_kwh::DECIMAL(30, 6))::DOUBLE AS base,
           sum(energie_hp_kwh::DECIMAL(30, 6))::DOUBLE AS hp, sum(energie_hc_kwh::DECIMAL(30, 6))::DOUBLE AS hc
    FROM monthly_billing GROUP BY ALL
)
SELECT rsc, mois_annee, registre, provision_kwh, mesure_kwh, mesure_kwh - provision_kwh AS solde_kwh
FROM (
    SELECT i.*, CASE WHEN NOT m.unknown THEN CASE registre WHEN 'base' THEN base WHEN 'hp' THEN hp ELSE hc END END AS mesure_kwh
    FROM invoiced i LEFT JOIN metered m USING (rsc, mois_annee)
)
