-- uses: readings
SELECT occurrence_id, ordre_index, pdl, rsc, date_releve, fta, niveau_ouverture_services, evenement_declencheur,
       nature_index, id_calendrier_distributeur, index_base_kwh, index_hp_kwh, index_hc_kwh, index_hph_kwh,
       index_hch_kwh, index_hpb_kwh, index_hcb_kwh
FROM ev_sides
