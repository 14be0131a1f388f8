SELECT occurrence_id, file_name, flux, pdl, date_releve, index_base_kwh, index_hp_kwh, index_hc_kwh, index_hph_kwh,
       index_hch_kwh, index_hpb_kwh, index_hcb_kwh
FROM periodic_readings
WHERE flux = 'R151'
  AND date_releve >= timezone('Europe/Paris', TIMESTAMP '2024-01-01 00:00:00')
  AND date_releve <= timezone('Europe/Paris', TIMESTAMP '2026-01-01 00:00:00')
