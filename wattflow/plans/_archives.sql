arch AS (
    SELECT zip_name, flux, members, string_split(zip_name, '_') AS p FROM feed_archives
    WHERE flux IN ('C15', 'R15', 'C12', 'F15', 'F12', 'X12', 'X13', 'R151')
),
arch_parsed AS (
    SELECT zip_name, flux, members, p,
           CASE flux WHEN 'C15' THEN 7 WHEN 'R15' THEN 7 WHEN 'C12' THEN 6 WHEN 'F15' THEN 11 WHEN 'F12' THEN 9
                     WHEN 'X12' THEN 5 WHEN 'X13' THEN 5 WHEN 'R151' THEN 10 END AS n,
           CASE flux WHEN 'C15' THEN 6 WHEN 'R15' THEN 6 WHEN 'C12' THEN 5 WHEN 'F15' THEN 10 WHEN 'F12' THEN 6
                     WHEN 'X12' THEN 4 WHEN 'X13' THEN 4 WHEN 'R151' THEN 6 END AS npos,
           CASE flux WHEN 'C15' THEN 7 WHEN 'R15' THEN 7 WHEN 'C12' THEN 6 WHEN 'F15' THEN 11 WHEN 'F12' THEN 9
                     WHEN 'X12' THEN 5 WHEN 'X13' THEN 5 WHEN 'R151' THEN 10 END AS tpos,
           CASE flux WHEN 'C15' THEN flux || '|' || p[4] || '|' || p[5]
                     WHEN 'R15' THEN flux || '|' || p[4] || '|' || p[5]
                     WHEN 'C12' THEN flux || '|' || p[4]
                     WHEN 'F15' THEN flux || '|' || p[3] || '|' || p[4] || '|' || p[5] || '|' || p[6] || '|' || p[7] || '|' || p[8]
                     WHEN 'F12' THEN flux || '|' || p[3] || '|' || p[4] || '|' || p[5]
                     WHEN 'X12' THEN flux || '|' || p[3]
                     WHEN 'X13' THEN flux || '|' || p[3]
                     WHEN 'R151' THEN flux || '|' || p[5] END AS cle
    FROM arch
),
arch_ok AS (
    SELECT *, len(p) = n AND p[2] = flux AND regexp_full_match(p[npos], '[0-9]{5}')
              AND regexp_full_match(p[tpos], '[0-9]{14}\.zip') AS reconnu,
           p[npos] AS numero, substr(p[tpos], 1, 14) AS horodatage
    FROM arch_parsed
)
