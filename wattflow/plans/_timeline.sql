timeline_rows AS (
    SELECT r.rsc, r.pdl, r.date_releve, r.ordre_index, r.source, r.releve_id, r.nature_index, r.fta,
           r.niveau_ouverture_services, NULL::BOOLEAN AS releve_manquant,
           r.index_base_kwh, r.index_hp_kwh, r.index_hc_kwh, r.index_hph_kwh, r.index_hch_kwh, r.index_hpb_kwh,
           r.index_hcb_kwh, 0 AS prio
    FROM readings r
    WHERE r.source = 'flux_C15'
      AND EXISTS (SELECT 1 FROM energy_flags f WHERE f.impacte_energie AND f.rsc = r.rsc AND f.date_evenement = r.date_releve)
      AND EXISTS (SELECT 1 FROM spine s WHERE NOT s.is_boundary AND s.rsc = r.rsc AND s.date_evenement = r.date_releve)
    UNION ALL
    SELECT b.rsc, b.pdl, b.date_evenement, false, p.source, p.releve_id, p.nature_index, b.formule_tarifaire_acheminement,
           b.niveau_ouverture_services, p.source IS NULL,
           p.index_base_kwh, p.index_hp_kwh, p.index_hc_kwh, p.index_hph_kwh, p.index_hch_kwh, p.index_hpb_kwh,
           p.index_hcb_kwh,
           CASE p.source WHEN 'flux_R64' THEN 1 WHEN 'flux_R151' THEN 2 ELSE 3 END
    FROM spine b
    LEFT JOIN readings p
      ON regexp_replace(p.pdl, '^\s+|\s+$', '', 'g') = regexp_replace(b.pdl, '^\s+|\s+$', '', 'g') AND p.source IN ('flux_R64', 'flux_R151')
     AND timezone('Europe/Paris', p.date_releve)::DATE = timezone('Europe/Paris', b.date_evenement)::DATE
    WHERE b.is_boundary
),
timeline AS (
    SELECT * EXCLUDE (prio) FROM timeline_rows
    QUALIFY row_number() OVER (PARTITION BY rsc, date_releve, ordre_index ORDER BY prio, releve_id NULLS FIRST) = 1
),
ep_lagged AS (
    SELECT t.*,
           lag(date_releve) OVER w AS p_date, lag(source) OVER w AS p_source, lag(nature_index) OVER w AS p_nature,
           lag(niveau_ouverture_services) OVER w AS p_level,
           (index_base_kwh - lag(index_base_kwh) OVER w)::DOUBLE AS d_base,
           (index_hp_kwh - lag(index_hp_kwh) OVER w)::DOUBLE AS d_hp,
           (index_hc_kwh - lag(index_hc_kwh) OVER w)::DOUBLE AS d_hc,
           (index_hph_kwh - lag(index_hph_kwh) OVER w)::DOUBLE AS d_hph,
           (index_hch_kwh - lag(index_hch_kwh) OVER w)::DOUBLE AS d_hch,
           (index_hpb_kwh - lag(index_hpb_kwh) OVER w)::DOUBLE AS d_hpb,
           (index_hcb_kwh - lag(index_hcb_kwh) OVER w)::DOUBLE AS d_hcb,
           row_number() OVER w AS k
    FROM timeline t
    WHERE date_releve <= timezone('Europe/Paris', TIMESTAMP '2026-01-01 00:00:00')
    WINDOW w AS (PARTITION BY rsc ORDER BY date_releve, ordre_index)
),
energy_periods AS (
    SELECT rsc, pdl, p_date AS debut, date_releve AS fin,
           date_diff('day', timezone('Europe/Paris', p_date)::DATE, timezone('Europe/Paris', date_releve)::DATE)::INTEGER AS nb_jours,
           strftime(timezone('Europe/Paris', p_date), '%Y-%m') AS mois_annee, fta,
           p_source AS source_avant, source AS source_apres,
           CASE greatest(
                    CASE WHEN p_nature IN ('réel', 'corrigé') THEN 0 WHEN p_nature = 'estimé' THEN 1 ELSE 2 END,
                    CASE WHEN nature_index IN ('réel', 'corrigé') THEN 0 WHEN nature_index = 'estimé' THEN 1 ELSE 2 END)
                WHEN 0 THEN 'réelle' WHEN 1 THEN 'estimée' ELSE 'incalculable' END AS qualite,
           CASE WHEN coalesce(TRY_CAST(p_level AS INTEGER) >= 1, false) AND coalesce(TRY_CAST(niveau_ouverture_services AS INTEGER) >= 1, false)
                THEN 'communicante' ELSE 'non_communicante' END AS statut_communication,
           0 + coalesce(d_base, 0) + coalesce(d_hp, 0) + coalesce(d_hc, 0) + coalesce(d_hph, 0) + coalesce(d_hch, 0)
             + coalesce(d_hpb, 0) + coalesce(d_hcb, 0) AS energie_base_kwh,
           coalesce(d_hp, 0) + coalesce(d_hph, 0) + coalesce(d_hpb, 0) AS energie_hp_kwh,
           coalesce(d_hc, 0) + coalesce(d_hch, 0) + coalesce(d_hcb, 0) AS energie_hc_kwh,
           d_hph AS energie_hph_kwh, d_hch AS energie_hch_kwh, d_hpb AS energie_hpb_kwh, d_hcb AS energie_hcb_kwh
    FROM ep_lagged
    WHERE k > 1
      AND date_diff('day', timezone('Europe/Paris', p_date)::DATE, timezone('Europe/Paris', date_releve)::DATE) <> 0
),
variable_charge AS (
    SELECT e.*,
           round_even((coalesce(e.energie_base_kwh * g.c_base / 100, 0) + coalesce(e.energie_hp_kwh * g.c_hp / 100, 0)
               + coalesce(e.energie_hc_kwh * g.c_hc / 100, 0) + coalesce(e.energie_hph_kwh * g.c_hph / 100, 0)
               + coalesce(e.energie_hch_kwh * g.c_hch / 100, 0) + coalesce(e.energie_hpb_kwh * g.c_hpb / 100, 0)
               + coalesce(e.energie_hcb_kwh * g.c_hcb / 100, 0)) * 100, 0) / 100 AS turpe_variable_eur
    FROM energy_periods e
    JOIN tariff_grid g
      ON e.fta = g.formule_tarifaire_acheminement
     AND g.start <= e.debut
     AND e.debut < coalesce(g."end", TIMESTAMPTZ '2100-01-01 00:00:00+00')
),
monthly_energy AS (
    SELECT rsc, pdl, mois_annee, min(debut) AS debut, max(fin) AS fin,
           coalesce(sum(energie_base_kwh::DECIMAL(30, 6))::DOUBLE, 0) AS energie_base_kwh,
           coalesce(sum(energie_hp_kwh::DECIMAL(30, 6))::DOUBLE, 0) AS energie_hp_kwh,
           coalesce(sum(energie_hc_kwh::DECIMAL(30, 6))::DOUBLE, 0) AS energie_hc_kwh,
           coalesce(sum(turpe_variable_eur::DECIMAL(30, 6))::DOUBLE, 0) AS turpe_variable_eur,
           count(*) AS nb_sous_periodes_energie,
           CASE max(CASE WHEN qualite = 'réelle' THEN 0 WHEN qualite = 'estimée' THEN 1 ELSE 2 END)
               WHEN 0 THEN 'réelle' WHEN 1 THEN 'estimée' ELSE 'incalculable' END AS qualite,
           CASE WHEN bool_and(statut_communication = 'communicante') THEN 'communicante' ELSE 'non_communicante' END
               AS statut_communication
    FROM variable_charge
    GROUP BY rsc, pdl, mois_annee
),
monthly_billing AS (
    SELECT rsc, pdl, mois_annee,
           coalesce(s.debut, e.debut) AS debut, coalesce(s.fin, e.fin) AS fin,
           coalesce(s.nb_jours, date_diff('day', timezone('Europe/Paris', coalesce(s.debut, e.debut))::DATE,
                                          timezone('Europe/Paris', coalesce(s.fin, e.fin))::DATE))::BIGINT AS nb_jours,
           coalesce(s.puissance_moyenne_kva, 0) AS puissance_moyenne_kva,
           coalesce(s.fta, 'INCONNU') AS fta,
           coalesce(e.energie_base_kwh, 0) AS energie_base_kwh,
           coalesce(e.energie_hp_kwh, 0) AS energie_hp_kwh,
           coalesce(e.energie_hc_kwh, 0) AS energie_hc_kwh,
           coalesce(s.turpe_fixe_eur, 0) AS turpe_fixe_eur,
           coalesce(e.turpe_variable_eur, 0) AS turpe_variable_eur,
           coalesce(s.nb_sous_periodes_abo, 1) AS nb_sous_periodes_abo,
           coalesce(e.nb_sous_periodes_energie, 0) AS nb_sous_periodes_energie,
           (coalesce(s.nb_sous_periodes_abo, 1) > 1 OR coalesce(e.nb_sous_periodes_energie, 0) > 1) AS has_changement,
           coalesce(e.qualite, 'incalculable') AS qualite,
           coalesce(e.statut_communication, 'non_communicante') AS statut_communication,
           coalesce(s.memo_puissance, '') AS memo_puissance
    FROM monthly_subscriptions s
    FULL OUTER JOIN monthly_energy e USING (rsc, pdl, mois_annee)
)
