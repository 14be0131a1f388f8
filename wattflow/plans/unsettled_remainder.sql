-- uses: billed
SELECT pdl, strftime(m, '%Y-%m') AS mois_annee,
       coalesce(sum(date_diff('day', debut, fin)) FILTER (WHERE inside), 0)::BIGINT AS jours_regles,
       coalesce(sum(total::DECIMAL(30, 6)) FILTER (WHERE inside), 0)::DOUBLE AS energie_reglee_kwh,
       (max(dim) - coalesce(sum(date_diff('day', debut, fin)) FILTER (WHERE inside), 0))::BIGINT AS jours_restants
FROM (SELECT *, debut >= m AND fin <= (m + INTERVAL 1 MONTH)::DATE AS inside FROM window_months)
GROUP BY 1, 2
