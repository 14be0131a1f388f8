-- uses: billed
SELECT pdl, count(*) AS nb_fenetres, count_if(debut < prev_fin) AS nb_chevauchements,
       count_if(debut = prev_fin) AS nb_adjacents, count_if(debut > prev_fin) AS nb_trous,
       sum(date_diff('day', debut, fin))::BIGINT AS jours_couverts,
       date_diff('day', min(debut), max(fin))::BIGINT AS etendue_jours
FROM (SELECT *, lag(fin) OVER (PARTITION BY pdl ORDER BY debut, fin) AS prev_fin FROM billed)
GROUP BY pdl
