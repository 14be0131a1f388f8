-- uses: spine, history, subscriptions, readings, timeline, taxes
SELECT pdl, min(order_name) AS order_name,
       round_even(sum(turpe_fixe_eur::DECIMAL(30, 6))::DOUBLE * 100, 0) / 100 AS turpe_fixe_eur,
       round_even(sum(cta_eur::DECIMAL(30, 6))::DOUBLE * 100, 0) / 100 AS cta_eur,
       array_to_string(list_transform(list_sort(list_distinct(list(taux_cta_pct))), lambda x: x::VARCHAR), ' ; ') AS taux
FROM monthly_cta
WHERE trimestre = '2025-T1'
GROUP BY pdl
