billed AS (
    SELECT * FROM billed_energy
    QUALIFY row_number() OVER (
        PARTITION BY pdl, debut, fin
        ORDER BY CASE WHEN code_grille = 'D' AND code_calendrier = 'DI000003' THEN 0
                      WHEN code_grille = 'D' AND code_calendrier = 'DI000001' THEN 1
                      WHEN code_grille = 'D' THEN 2 ELSE 3 END,
                 modification_date DESC, date_creation DESC, occurrence_id DESC) = 1
),
billed_totals AS (
    SELECT *, coalesce(energie_base_kwh, energie_hp_kwh + energie_hc_kwh,
                       energie_hph_kwh + energie_hch_kwh + energie_hpb_kwh + energie_hcb_kwh)::DOUBLE AS total
    FROM billed
),
billed_windows AS (
    SELECT * FROM billed_totals WHERE fin > debut AND total IS NOT NULL
),
window_months AS (
    SELECT w.pdl, w.debut, w.fin, w.total, m::DATE AS m,
           date_diff('day', greatest(w.debut, m::DATE), least(w.fin, (m + INTERVAL 1 MONTH)::DATE)) AS jours,
           date_diff('day', m::DATE, (m + INTERVAL 1 MONTH)::DATE) AS dim
    FROM billed_windows w,
         unnest(generate_series(date_trunc('month', w.debut)::TIMESTAMP, date_trunc('month', w.fin - 1)::TIMESTAMP, INTERVAL 1 MONTH)) AS t(m)
)
