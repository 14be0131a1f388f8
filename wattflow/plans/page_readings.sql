SELECT rang, occurrence_id, pdl, date_releve, flux, index_base_kwh, index_hp_kwh, index_hc_kwh
FROM (
    SELECT *, row_number() OVER (ORDER BY pdl, date_releve NULLS FIRST, occurrence_id, modification_date) AS rang
    FROM periodic_readings
)
WHERE rang BETWEEN 1 AND 100
