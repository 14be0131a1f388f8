-- uses: spine, history, subscriptions, readings, timeline
WITH sold AS (
    SELECT x_ref_situation_contractuelle AS rsc, invoice_ids FROM erp_orders WHERE state = 'sale'
),
billed_lines AS (
    SELECT DISTINCT o.rsc, strftime(l.invoice_date - INTERVAL 1 MONTH, '%Y-%m') AS mois_annee, l.move_state
    FROM (SELECT rsc, unnest(invoice_ids) AS move FROM sold) o JOIN erp_invoice_lines l ON l.move_id = o.move
    WHERE l.invoice_date IS NOT NULL AND l.categ_name IN ('Abonnements', 'Base', 'HP', 'HC')
)
SELECT rsc, pdl, mois_annee,
       CASE WHEN NOT EXISTS (SELECT 1 FROM sold o WHERE o.rsc = m.rsc) THEN 'sans_commande'
            WHEN EXISTS (SELECT 1 FROM billed_lines b WHERE b.rsc = m.rsc AND b.mois_annee = m.mois_annee AND b.move_state = 'draft') THEN 'brouillon'
            ELSE 'sans_facture' END AS motif,
       nb_jours, energie_base_kwh, turpe_fixe_eur, turpe_variable_eur
FROM monthly_billing m
WHERE NOT EXISTS (SELECT 1 FROM billed_lines b WHERE b.rsc = m.rsc AND b.mois_annee = m.mois_annee AND b.move_state = 'posted')
