month_lines AS (
    SELECT o.id AS order_id, o.name AS order_name, regexp_replace(o.x_pdl, '^\s+|\s+$', '', 'g') AS pdl,
           o.x_ref_situation_contractuelle AS rsc, o.x_lisse, l.move_id, l.id AS line_id, l.invoice_date,
           l.categ_name AS categorie_produit, l.quantity, l.move_state = 'draft' AS est_brouillon
    FROM (SELECT *, unnest(invoice_ids) AS mid FROM erp_orders WHERE state = 'sale') o
    JOIN erp_invoice_lines l ON l.move_id = o.mid
    WHERE l.invoice_date = DATE '2026-01-05'
),
meters AS (
    SELECT rsc, num_compteur FROM spine
    WHERE date_evenement <= timezone('Europe/Paris', TIMESTAMP '2026-01-01 00:00:00')
    QUALIFY row_number() OVER (PARTITION BY rsc ORDER BY date_evenement DESC, is_boundary DESC, occurrence_id DESC NULLS LAST) = 1
),
reconciled AS (
    SELECT l.*, m.qualite, mt.num_compteur,
           CASE l.categorie_produit WHEN 'Base' THEN m.energie_base_kwh WHEN 'HP' THEN m.energie_hp_kwh
                WHEN 'HC' THEN m.energie_hc_kwh WHEN 'Abonnements' THEN m.nb_jours::DOUBLE END AS quantite_reseau
    FROM month_lines l
    LEFT JOIN (SELECT * FROM monthly_billing WHERE mois_annee = '2025-12') m ON m.rsc = l.rsc
    LEFT JOIN meters mt ON mt.rsc = l.rsc
    WHERE l.categorie_produit IN ('Base', 'HP', 'HC', 'Abonnements')
),
reconciled_flags AS (
    SELECT *,
           coalesce(est_brouillon, false) AND coalesce(quantite_reseau > 0, false) AS a_facturer,
           coalesce(est_brouillon, false) AND coalesce(quantite_reseau = 0, false) AS a_supprimer
    FROM reconciled
)
