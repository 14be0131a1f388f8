-- uses: archives
WITH seq AS (
    SELECT *, numero::INTEGER AS num,
           lag(numero::INTEGER) OVER (PARTITION BY cle ORDER BY horodatage, numero::INTEGER, zip_name) AS prev,
           row_number() OVER (PARTITION BY cle ORDER BY horodatage DESC, numero::INTEGER DESC, zip_name DESC) AS from_end
    FROM arch_ok WHERE reconnu
)
SELECT 'trou' AS anomalie, flux, cle,
       CASE WHEN num = prev + 2 THEN lpad((prev + 1)::VARCHAR, 5, '0')
            ELSE lpad((prev + 1)::VARCHAR, 5, '0') || '-' || lpad((num - 1)::VARCHAR, 5, '0') END AS detail,
       zip_name
FROM seq WHERE num > prev + 1
UNION ALL
SELECT 'queue_inverifiable', flux, cle, numero, zip_name FROM seq WHERE from_end = 1
UNION ALL
SELECT 'nom_non_reconnu', flux, NULL, NULL, zip_name FROM arch_ok WHERE NOT reconnu
