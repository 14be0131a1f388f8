WITH last_state AS (
    SELECT regexp_replace(pdl, '^\s+|\s+$', '', 'g') AS pdl, rsc,
           arg_max(etat_contractuel, (date_evenement, occurrence_id)) AS etat
    FROM contract_events WHERE rsc IS NOT NULL GROUP BY 1, 2
),
live AS (
    SELECT pdl, list_sort(list(DISTINCT rsc)) AS candidats FROM last_state
    WHERE etat IS NULL OR etat <> 'RESILIE' GROUP BY pdl
),
o AS (SELECT id AS order_id, regexp_replace(x_pdl, '^\s+|\s+$', '', 'g') AS pdl FROM erp_orders)
SELECT o.order_id, o.pdl,
       CASE WHEN len(coalesce(l.candidats, [])) = 1 THEN l.candidats[1] END AS rsc,
       CASE WHEN len(coalesce(l.candidats, [])) = 0 THEN 'aucun' WHEN len(l.candidats) > 1 THEN 'plusieurs' END AS motif,
       coalesce(l.candidats, []::VARCHAR[]) AS candidats
FROM o LEFT JOIN live l USING (pdl)
