WITH versions AS (
    SELECT 'turpe' AS taxe, start, reference, NULL::DOUBLE AS rate FROM tariff_grid
    UNION ALL
    SELECT tax, start, reference, rate FROM tax_rates
),
latest AS (
    SELECT taxe, start, min(reference) AS reference, min(rate) AS rate
    FROM versions
    WHERE timezone('Europe/Paris', start)::DATE <= DATE '2025-12-31'
    GROUP BY taxe, start
    QUALIFY row_number() OVER (PARTITION BY taxe ORDER BY start DESC) = 1
),
taxes AS (SELECT * FROM (VALUES ('turpe', DATE '2025-08-01'), ('accise', DATE '2025-01-01'), ('cta', NULL::DATE)) t(taxe, due))
SELECT t.taxe, timezone('Europe/Paris', l.start)::DATE AS derniere_date, l.reference, l.rate AS taux,
       CASE WHEN l.start IS NULL THEN true
            ELSE coalesce(timezone('Europe/Paris', l.start)::DATE < t.due, false) END AS perime
FROM taxes t LEFT JOIN latest l USING (taxe)
