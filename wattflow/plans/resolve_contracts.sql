WITH ids AS (
    SELECT DISTINCT id_affaire FROM (
        SELECT id_affaire FROM contract_events WHERE id_affaire IS NOT NULL
        UNION ALL SELECT affaire_id FROM case_milestones)
),
cands AS (
    SELECT id_affaire, list_sort(list(DISTINCT rsc)) AS c
    FROM contract_events WHERE rsc IS NOT NULL AND id_affaire IS NOT NULL GROUP BY id_affaire
)
SELECT i.id_affaire,
       CASE WHEN len(c.c) = 1 THEN c.c[1] END AS rsc,
       CASE WHEN len(c.c) = 1 THEN NULL
            WHEN len(c.c) > 1 THEN 'ambigu: ' || array_to_string(c.c, ', ')
            WHEN i.id_affaire IN (SELECT affaire_id FROM case_milestones) THEN 'sans_contrat'
            ELSE 'inconnu' END AS erreur
FROM ids i LEFT JOIN cands c USING (id_affaire)
