-- uses: readings
SELECT releve_id, source, pdl, date_releve, ordre_index, nature_index, occurrence_id, rsc, fta,
       niveau_ouverture_services, id_calendrier_distributeur, evenement_declencheur, index_base_kwh, index_hp_kwh,
       index_hc_kwh, index_hph_kwh, index_hch_kwh, index_hpb_kwh, index_hcb_kwh
FROM readings
