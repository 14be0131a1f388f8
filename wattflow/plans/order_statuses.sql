-- uses: spine, history, subscriptions, readings, timeline, reconcile
SELECT order_id, order_name, a_jour,
       CASE WHEN NOT a_jour THEN 'draft'
            WHEN ('0x' || substr(md5('0|' || order_id::VARCHAR), 1, 8))::BIGINT % 10000 < 500 THEN 'populated'
            ELSE 'checked' END AS x_invoicing_state
FROM (
    SELECT order_id, order_name,
           bool_and(qualite IS NOT NULL AND (qualite <> 'incalculable' OR coalesce(x_lisse, false))) AS a_jour
    FROM reconciled_flags
    GROUP BY order_id, order_name
)
