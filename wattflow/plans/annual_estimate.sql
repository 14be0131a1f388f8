-- uses: billed
SELECT pdl,
       CASE WHEN bool_and(h4) THEN '4_cadrans' WHEN bool_and(h2) THEN 'hp_hc' ELSE 'base' END AS profondeur,
       sum(total) AS annuel_kwh,
       CASE WHEN bool_and(h4) THEN sum((energie_hph_kwh + energie_hpb_kwh)::DOUBLE)
            WHEN bool_and(h2) THEN sum(coalesce(energie_hp_kwh, energie_hph_kwh + energie_hpb_kwh)::DOUBLE) END AS annuel_hp_kwh,
       CASE WHEN bool_and(h4) THEN sum((energie_hch_kwh + energie_hcb_kwh)::DOUBLE)
            WHEN bool_and(h2) THEN sum(coalesce(energie_hc_kwh, energie_hch_kwh + energie_hcb_kwh)::DOUBLE) END AS annuel_hc_kwh,
       sum(total) / 12 AS mensuel_kwh,
       sum(date_diff('day', debut, least(fin, DATE '2026-01-01')))::BIGINT AS jours_couverts,
       sum(date_diff('day', debut, least(fin, DATE '2026-01-01'))) / 30.4375 AS mois_couverts,
       sum(date_diff('day', debut, least(fin, DATE '2026-01-01'))) >= 365 AS suffisant,
       CASE WHEN count_if(code_nature = 'R') * 2 > count(*) THEN 'réelle' ELSE 'estimée' END AS qualite,
       bool_or(code_nature = 'C') AS regularisation,
       sum(date_diff('day', debut, least(fin, DATE '2026-01-01'))) < 365 OR count_if(code_nature = 'R') * 2 <= count(*) AS alerte
FROM (
    SELECT *,
           (energie_hph_kwh IS NOT NULL AND energie_hch_kwh IS NOT NULL AND energie_hpb_kwh IS NOT NULL AND energie_hcb_kwh IS NOT NULL) AS h4,
           ((energie_hp_kwh IS NOT NULL AND energie_hc_kwh IS NOT NULL)
            OR (energie_hph_kwh IS NOT NULL AND energie_hch_kwh IS NOT NULL AND energie_hpb_kwh IS NOT NULL AND energie_hcb_kwh IS NOT NULL)) AS h2
    FROM billed_totals
    WHERE debut >= DATE '2025-01-01' AND debut < DATE '2026-01-01'
)
GROUP BY pdl
