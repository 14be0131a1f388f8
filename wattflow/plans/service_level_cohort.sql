WITH ev AS (
    SELECT DISTINCT * FROM contract_events
    WHERE rsc IS NOT NULL AND timezone('Europe/Paris', date_evenement)::DATE <= DATE '2025-12-31'
),
spans AS (
    SELECT rsc, timezone('Europe/Paris', min(date_evenement))::DATE AS debut,
           timezone('Europe/Paris', min(date_evenement) FILTER (WHERE evenement_declencheur IN ('RES', 'CFNS')))::DATE AS fin
    FROM contract_events WHERE rsc IS NOT NULL GROUP BY rsc
),
present AS (
    SELECT rsc FROM spans WHERE debut <= DATE '2025-12-31' AND (fin IS NULL OR DATE '2025-12-31' < fin)
),
ordered AS (
    SELECT ev.*,
           sum(CASE WHEN coalesce(niveau_ouverture_services = '0', false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY rsc ORDER BY date_evenement, occurrence_id ROWS UNBOUNDED PRECEDING) AS run
    FROM ev WHERE rsc IN (SELECT rsc FROM present)
),
latest AS (
    SELECT * FROM ordered
    QUALIFY row_number() OVER (PARTITION BY rsc ORDER BY date_evenement DESC, occurrence_id DESC) = 1
),
run_start AS (
    SELECT o.rsc, min(o.date_evenement) AS start
    FROM ordered o JOIN latest l ON o.rsc = l.rsc AND o.run = l.run
    WHERE coalesce(o.niveau_ouverture_services = '0', false)
    GROUP BY o.rsc
),
aged AS (
    SELECT l.niveau_ouverture_services AS niveau, l.type_compteur, l.categorie,
           date_diff('day', coalesce(l.date_changement_niveau_ouverture_services, timezone('Europe/Paris', r.start)::DATE),
                     DATE '2025-12-31') AS age
    FROM latest l LEFT JOIN run_start r USING (rsc)
)
SELECT niveau, type_compteur, categorie,
       CASE WHEN niveau = '0' THEN
           CASE WHEN age < 90 THEN '<90' WHEN age < 180 THEN '90-180' WHEN age < 365 THEN '180-365'
                WHEN age < 730 THEN '365-730' ELSE '>=730' END
       END AS tranche,
       count(*) AS nb
FROM aged
GROUP BY ALL
