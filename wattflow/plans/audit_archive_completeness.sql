-- uses: archives
WITH member_ranks AS (
    SELECT zip_name, flux,
           regexp_extract(m, '_([0-9]+)_([0-9]+)\.[^._]*$', 1)::INTEGER AS rang,
           regexp_extract(m, '_([0-9]+)_([0-9]+)\.[^._]*$', 2)::INTEGER AS total
    FROM (SELECT zip_name, flux, unnest(members) AS m FROM feed_archives
          WHERE flux NOT IN ('F15', 'R64', 'R67', 'R151'))
    WHERE regexp_matches(m, '_([0-9]+)_([0-9]+)\.[^._]*$')
),
single AS (
    SELECT flux, zip_name AS groupe, max(total) AS total,
           count(DISTINCT rang) FILTER (WHERE rang BETWEEN 1 AND total_max) AS recus
    FROM (SELECT *, max(total) OVER (PARTITION BY zip_name) AS total_max FROM member_ranks)
    GROUP BY flux, zip_name
),
r151 AS (
    SELECT flux, cle || '|' || numero AS groupe, max(TRY_CAST(p[9] AS INTEGER)) AS total,
           list(DISTINCT TRY_CAST(p[8] AS INTEGER)) AS ranks
    FROM arch_ok WHERE flux = 'R151' AND reconnu
    GROUP BY flux, cle || '|' || numero
),
r151c AS (
    SELECT flux, groupe, total, len(list_filter(ranks, lambda r: r >= 1 AND r <= total)) AS recus FROM r151
)
SELECT flux, groupe, recus::INTEGER AS recus, total::INTEGER AS total,
       groupe || ' (' || recus || '/' || total || ')' AS detail
FROM (SELECT flux, groupe, total, recus FROM single UNION ALL SELECT flux, groupe, total, recus FROM r151c)
WHERE total IS NOT NULL AND recus < total
