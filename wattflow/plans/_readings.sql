ev_sides AS (
    SELECT occurrence_id, false AS ordre_index, regexp_replace(pdl, '^\s+|\s+$', '', 'g') AS pdl, rsc,
           date_evenement AS date_releve, formule_tarifaire_acheminement AS fta, niveau_ouverture_services,
           evenement_declencheur,
           CASE WHEN upper(avant_nature_index) = 'REEL' THEN 'réel' ELSE 'estimé' END AS nature_index,
           avant_id_calendrier_distributeur AS id_calendrier_distributeur,
           avant_index_base_kwh AS index_base_kwh, avant_index_hp_kwh AS index_hp_kwh, avant_index_hc_kwh AS index_hc_kwh,
           avant_index_hph_kwh AS index_hph_kwh, avant_index_hch_kwh AS index_hch_kwh,
           avant_index_hpb_kwh AS index_hpb_kwh, avant_index_hcb_kwh AS index_hcb_kwh
    FROM (SELECT DISTINCT * FROM contract_events)
    WHERE coalesce(avant_index_base_kwh, avant_index_hp_kwh, avant_index_hc_kwh, avant_index_hph_kwh,
                   avant_index_hch_kwh, avant_index_hpb_kwh, avant_index_hcb_kwh) IS NOT NULL
    UNION ALL
    SELECT occurrence_id, true, regexp_replace(pdl, '^\s+|\s+$', '', 'g'), rsc,
           date_evenement, formule_tarifaire_acheminement, niveau_ouverture_services, evenement_declencheur,
           CASE WHEN upper(apres_nature_index) = 'REEL' THEN 'réel' ELSE 'estimé' END,
           apres_id_calendrier_distributeur,
           apres_index_base_kwh, apres_index_hp_kwh, apres_index_hc_kwh, apres_index_hph_kwh, apres_index_hch_kwh,
           apres_index_hpb_kwh, apres_index_hcb_kwh
    FROM (SELECT DISTINCT * FROM contract_events)
    WHERE coalesce(apres_index_base_kwh, apres_index_hp_kwh, apres_index_hc_kwh, apres_index_hph_kwh,
                   apres_index_hch_kwh, apres_index_hpb_kwh, apres_index_hcb_kwh) IS NOT NULL
),
readings_all AS (
    SELECT substr(md5(concat_ws('|', 'flux_' || flux, pdl,
               CASE WHEN flux = 'R151' THEN strftime(timezone('Europe/Paris', date_releve)::DATE - 1, '%Y-%m-%d')
                    ELSE strftime(timezone('Europe/Paris', date_releve), '%Y-%m-%d %H:%M:%S') END,
               CASE WHEN flux = 'R64' THEN coalesce(type_releve, '') ELSE 'false' END)), 1, 16) AS releve_id,
           'flux_' || flux AS source, pdl, date_releve, false AS ordre_index,
           CASE WHEN flux = 'R151' THEN 'réel' WHEN statut_releve = 'CORR' THEN 'corrigé' ELSE 'réel' END AS nature_index,
           occurrence_id, NULL::VARCHAR AS rsc, NULL::VARCHAR AS fta, NULL::VARCHAR AS niveau_ouverture_services,
           id_calendrier_distributeur, NULL::VARCHAR AS evenement_declencheur,
           index_base_kwh, index_hp_kwh, index_hc_kwh, index_hph_kwh, index_hch_kwh, index_hpb_kwh, index_hcb_kwh
    FROM periodic_readings
    WHERE date_releve IS NOT NULL AND unite = 'kWh'
      AND (flux <> 'R151' OR id_calendrier_distributeur IN ('DI000001', 'DI000002', 'DI000003'))
    UNION ALL
    SELECT substr(md5(concat_ws('|', 'flux_C15', pdl, strftime(timezone('Europe/Paris', date_releve), '%Y-%m-%d %H:%M:%S'),
               CASE WHEN ordre_index THEN 'true' ELSE 'false' END)), 1, 16),
           'flux_C15', pdl, date_releve, ordre_index, nature_index, occurrence_id, rsc, fta, niveau_ouverture_services,
           id_calendrier_distributeur, evenement_declencheur,
           index_base_kwh, index_hp_kwh, index_hc_kwh, index_hph_kwh, index_hch_kwh, index_hpb_kwh, index_hcb_kwh
    FROM ev_sides
),
readings AS (
    SELECT * FROM readings_all
    QUALIFY row_number() OVER (PARTITION BY releve_id ORDER BY occurrence_id DESC) = 1
),
energy_flags AS (
    SELECT occurrence_id, rsc, date_evenement, evenement_declencheur,
           coalesce(
               evenement_declencheur IN ('MES', 'PMES', 'CFNE', 'RES', 'CFNS')
               OR avant_id_calendrier_distributeur <> apres_id_calendrier_distributeur
               OR avant_index_base_kwh <> apres_index_base_kwh OR avant_index_hp_kwh <> apres_index_hp_kwh
               OR avant_index_hc_kwh <> apres_index_hc_kwh OR avant_index_hph_kwh <> apres_index_hph_kwh
               OR avant_index_hch_kwh <> apres_index_hch_kwh OR avant_index_hpb_kwh <> apres_index_hpb_kwh
               OR avant_index_hcb_kwh <> apres_index_hcb_kwh
               OR formule_tarifaire_acheminement
                  <> lag(formule_tarifaire_acheminement) OVER (PARTITION BY rsc ORDER BY date_evenement, occurrence_id),
               false) AS impacte_energie
    FROM (SELECT DISTINCT * FROM contract_events WHERE rsc IS NOT NULL)
)
