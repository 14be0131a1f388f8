-- uses: spine, readings, timeline
SELECT rsc, pdl, date_releve, ordre_index, source, releve_id, nature_index, fta, niveau_ouverture_services,
       releve_manquant, index_base_kwh, index_hp_kwh, index_hc_kwh, index_hph_kwh, index_hch_kwh, index_hpb_kwh,
       index_hcb_kwh
FROM timeline
