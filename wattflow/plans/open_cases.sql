WITH latest AS (
    SELECT * FROM case_milestones
    QUALIFY row_number() OVER (PARTITION BY affaire_id, jalon_num ORDER BY modification_date DESC, file_name DESC) = 1
),
kept AS (
    SELECT * FROM latest WHERE (statut = 'COURS' OR statut IS NULL) AND (prestation IS NULL OR prestation NOT IN ('AME'))
)
SELECT affaire_id,
       arg_max_null(origine, jalon_num) AS origine, max(jalon_num) AS jalon_num, arg_max_null(statut, jalon_num) AS statut,
       arg_max_null(affaire_etat, jalon_num) AS affaire_etat, arg_max_null(affaire_etat_libelle, jalon_num) AS affaire_etat_libelle,
       arg_max_null(prestation, jalon_num) AS prestation, arg_max_null(pdl, jalon_num) AS pdl,
       min(jalon_date_heure) AS premier, max(jalon_date_heure) AS dernier,
       trunc((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+01') - epoch_us(min(jalon_date_heure))) / 86400000000)::BIGINT AS age_jours
FROM kept
GROUP BY affaire_id
