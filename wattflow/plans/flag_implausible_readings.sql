WITH daily AS (
    SELECT * FROM periodic_readings
    WHERE flux = 'R151' AND unite = 'kWh' AND id_calendrier_distributeur IN ('DI000001', 'DI000002', 'DI000003')
      AND date_releve IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pdl, date_releve ORDER BY modification_date DESC, occurrence_id DESC) = 1
),
facts AS (
    SELECT DISTINCT regexp_replace(pdl, '^\s+|\s+$', '', 'g') AS pdl, date_evenement, occurrence_id, evenement_declencheur,
           puissance_souscrite_kva::DOUBLE AS kva
    FROM contract_events
),
pairs AS (
    SELECT pdl, date_releve, lag(date_releve) OVER w AS avant,
           [{'r': 'base', 'e': index_base_kwh - lag(index_base_kwh) OVER w}, {'r': 'hp', 'e': index_hp_kwh - lag(index_hp_kwh) OVER w},
            {'r': 'hc', 'e': index_hc_kwh - lag(index_hc_kwh) OVER w}, {'r': 'hph', 'e': index_hph_kwh - lag(index_hph_kwh) OVER w},
            {'r': 'hch', 'e': index_hch_kwh - lag(index_hch_kwh) OVER w}, {'r': 'hpb', 'e': index_hpb_kwh - lag(index_hpb_kwh) OVER w},
            {'r': 'hcb', 'e': index_hcb_kwh - lag(index_hcb_kwh) OVER w}] AS energies
    FROM daily WINDOW w AS (PARTITION BY pdl ORDER BY date_releve)
),
powers AS (
    SELECT p.pdl, p.date_releve, arg_max(f.kva, (f.date_evenement, f.occurrence_id)) AS kva
    FROM pairs p JOIN facts f ON f.pdl = p.pdl AND f.date_evenement < p.date_releve AND f.kva IS NOT NULL
    GROUP BY 1, 2
),
judged AS (
    SELECT p.pdl, p.date_releve, x.r AS registre,
           CASE WHEN x.e < 0 AND EXISTS (SELECT 1 FROM facts f WHERE f.pdl = p.pdl AND f.evenement_declencheur = 'MDCTR'
                                           AND f.date_evenement >= p.avant AND f.date_evenement < p.date_releve) THEN 'remplacement'
                WHEN x.e < 0 THEN 'recul'
                WHEN x.e > w.kva * 24 * p.nb_jours THEN 'saut' END AS anomalie,
           x.e AS energie_kwh, p.nb_jours, w.kva AS puissance_kva
    FROM (SELECT *, date_diff('day', timezone('Europe/Paris', avant)::DATE, timezone('Europe/Paris', date_releve)::DATE) AS nb_jours
          FROM pairs) p
    LEFT JOIN powers w ON w.pdl = p.pdl AND w.date_releve = p.date_releve,
    unnest(p.energies) AS t(x)
)
SELECT * FROM judged WHERE anomalie IS NOT NULL
