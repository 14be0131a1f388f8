-- uses: spine, readings, timeline
WITH rules AS (
    SELECT e.rsc, e.debut, g.*,
           row_number() OVER (PARTITION BY e.rsc, e.debut ORDER BY g.start DESC) AS k
    FROM energy_periods e
    JOIN tariff_grid g
      ON e.fta = g.formule_tarifaire_acheminement AND g.start <= e.debut
     AND e.debut < coalesce(g."end", TIMESTAMPTZ '2100-01-01 00:00:00+00')
),
known AS (SELECT DISTINCT formule_tarifaire_acheminement AS fta FROM tariff_grid)
SELECT e.rsc, e.pdl, e.debut, e.fin, e.fta, e.energie_base_kwh, e.energie_hp_kwh, e.energie_hc_kwh,
       CASE WHEN r.k IS NOT NULL THEN
           round_even((coalesce(e.energie_base_kwh * r.c_base / 100, 0) + coalesce(e.energie_hp_kwh * r.c_hp / 100, 0)
               + coalesce(e.energie_hc_kwh * r.c_hc / 100, 0) + coalesce(e.energie_hph_kwh * r.c_hph / 100, 0)
               + coalesce(e.energie_hch_kwh * r.c_hch / 100, 0) + coalesce(e.energie_hpb_kwh * r.c_hpb / 100, 0)
               + coalesce(e.energie_hcb_kwh * r.c_hcb / 100, 0)) * 100, 0) / 100 END AS turpe_variable_eur,
       CASE WHEN e.fta IS NULL OR e.fta NOT IN (SELECT fta FROM known) THEN 'fta inconnue: ' || coalesce(e.fta, '∅')
            WHEN r.k IS NULL THEN 'aucune règle à cette date' END AS erreur
FROM energy_periods e
LEFT JOIN (SELECT * FROM rules WHERE k = 1) r ON r.rsc = e.rsc AND r.debut = e.debut
