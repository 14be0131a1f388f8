-- uses: spine, readings, timeline
SELECT rsc, pdl, date, type_ligne, evenement_declencheur, fta, puissance_souscrite_kva, reference, source, nature_index,
       ordre_index, index_base_kwh, index_hp_kwh, index_hc_kwh, index_hph_kwh, index_hch_kwh, index_hpb_kwh, index_hcb_kwh,
       fin, nb_jours, qualite, energie_base_kwh, energie_hp_kwh, energie_hc_kwh
FROM (
    SELECT rsc, pdl, date_evenement AS date, 'evenement' AS type_ligne, evenement_declencheur,
           formule_tarifaire_acheminement AS fta, puissance_souscrite_kva, occurrence_id AS reference,
           NULL::VARCHAR AS source, NULL::VARCHAR AS nature_index, NULL::BOOLEAN AS ordre_index,
           NULL::BIGINT AS index_base_kwh, NULL::BIGINT AS index_hp_kwh, NULL::BIGINT AS index_hc_kwh,
           NULL::BIGINT AS index_hph_kwh, NULL::BIGINT AS index_hch_kwh, NULL::BIGINT AS index_hpb_kwh,
           NULL::BIGINT AS index_hcb_kwh, NULL::TIMESTAMPTZ AS fin, NULL::INTEGER AS nb_jours, NULL::VARCHAR AS qualite,
           NULL::DOUBLE AS energie_base_kwh, NULL::DOUBLE AS energie_hp_kwh, NULL::DOUBLE AS energie_hc_kwh
    FROM (SELECT DISTINCT * FROM contract_events WHERE rsc IS NOT NULL)
    UNION ALL
    SELECT rsc, pdl, date_releve, 'releve', NULL, NULL, NULL, releve_id, source, nature_index, ordre_index,
           index_base_kwh, index_hp_kwh, index_hc_kwh, index_hph_kwh, index_hch_kwh, index_hpb_kwh, index_hcb_kwh,
           NULL, NULL, NULL, NULL, NULL, NULL
    FROM timeline WHERE releve_id IS NOT NULL
    UNION ALL
    SELECT rsc, pdl, debut, 'periode_energie', NULL, fta, NULL,
           rsc || '|' || strftime(timezone('Europe/Paris', debut), '%Y-%m-%d'), NULL, NULL, NULL,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, fin, nb_jours, qualite, energie_base_kwh, energie_hp_kwh, energie_hc_kwh
    FROM energy_periods
)
