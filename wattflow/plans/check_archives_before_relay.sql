WITH ranked AS (
    SELECT zip_name, flux, members,
           list_transform(list_filter(members, lambda m: regexp_matches(m, '_([0-9]+)_([0-9]+)\.[^._]*$')),
                          lambda m: {'rang': regexp_extract(m, '_([0-9]+)_([0-9]+)\.[^._]*$', 1)::INTEGER,
                                'total': regexp_extract(m, '_([0-9]+)_([0-9]+)\.[^._]*$', 2)::INTEGER}) AS rk
    FROM feed_archives
),
checks AS (
    SELECT zip_name, flux,
           len(list_distinct(list_transform(rk, lambda r: r.total))) > 1 AS conflict,
           flux <> 'R151' AND coalesce(list_max(list_transform(rk, lambda r: r.total)) >= 1, false)
               AND len(list_filter(range(1, list_max(list_transform(rk, lambda r: r.total)) + 1),
                                   lambda x: NOT list_contains(list_transform(rk, lambda r: r.rang), x))) > 0 AS missing,
           flux = 'F15' AND NOT len(list_filter(members, lambda m: suffix(m, '_FA.xml'))) > 0 AS no_fa
    FROM ranked
)
SELECT zip_name, flux, 'totaux_incoherents' AS motif FROM checks WHERE conflict
UNION ALL SELECT zip_name, flux, 'rang_manquant' FROM checks WHERE missing
UNION ALL SELECT zip_name, flux, 'sans_fa' FROM checks WHERE no_fa
