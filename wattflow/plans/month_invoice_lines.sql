SELECT o.id AS order_id, o.name AS order_name, regexp_replace(o.x_pdl, '^\s+|\s+$', '', 'g') AS pdl,
       o.x_ref_situation_contractuelle AS rsc, o.x_lisse, l.move_id, l.id AS line_id, l.invoice_date,
       l.categ_name AS categorie_produit, l.quantity, l.move_state = 'draft' AS est_brouillon
FROM (SELECT *, unnest(invoice_ids) AS mid FROM erp_orders WHERE state = 'sale') o
JOIN erp_invoice_lines l ON l.move_id = o.mid
WHERE l.invoice_date = DATE '2026-01-05'
