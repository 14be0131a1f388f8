sub_raw AS (
    SELECT rsc, pdl, date_evenement AS debut,
           lead(date_evenement) OVER (PARTITION BY rsc ORDER BY date_evenement, is_boundary, occurrence_id NULLS FIRST) AS fin,
           formule_tarifaire_acheminement AS fta, puissance_souscrite_kva
    FROM change_points
    WHERE impacte_abonnement
),
subscription_periods AS (
    SELECT rsc, pdl, debut, fin,
           date_diff('day', timezone('Europe/Paris', debut)::DATE, timezone('Europe/Paris', fin)::DATE)::INTEGER AS nb_jours,
           strftime(timezone('Europe/Paris', debut), '%Y-%m') AS mois_annee, fta, puissance_souscrite_kva
    FROM sub_raw
    WHERE fin IS NOT NULL
      AND date_diff('day', timezone('Europe/Paris', debut)::DATE, timezone('Europe/Paris', fin)::DATE) <> 0
),
fixed_charge AS (
    SELECT p.*,
           round_even((g.b * p.puissance_souscrite_kva + g.cg + g.cc) / 365 * p.nb_jours * 100, 0) / 100 AS turpe_fixe_eur
    FROM subscription_periods p
    JOIN tariff_grid g
      ON p.fta = g.formule_tarifaire_acheminement
     AND g.start <= p.debut
     AND p.debut < coalesce(g."end", TIMESTAMPTZ '2100-01-01 00:00:00+00')
),
sub_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rsc, pdl, mois_annee ORDER BY debut) AS k
    FROM fixed_charge
),
monthly_subscriptions AS (
    SELECT rsc, pdl, mois_annee, min(debut) AS debut, max(fin) AS fin, sum(nb_jours)::BIGINT AS nb_jours,
           sum(puissance_souscrite_kva * nb_jours) / sum(nb_jours) AS puissance_moyenne_kva,
           arg_min(fta, debut) AS fta,
           sum(turpe_fixe_eur::DECIMAL(30, 6))::DOUBLE AS turpe_fixe_eur,
           count(*) AS nb_sous_periodes_abo,
           count(*) > 1 AS has_changement,
           CASE WHEN count(DISTINCT puissance_souscrite_kva) > 1 THEN
               string_agg(
                   CASE WHEN k = 1 THEN printf('%d jours à %dkVA', nb_jours, trunc(puissance_souscrite_kva)::BIGINT)
                        ELSE printf('puis le %s : %d jours à %dkVA', strftime(timezone('Europe/Paris', debut), '%d/%m/%Y'),
                                    nb_jours, trunc(puissance_souscrite_kva)::BIGINT) END,
                   ', ' ORDER BY debut)
           ELSE '' END AS memo_puissance
    FROM sub_numbered
    GROUP BY rsc, pdl, mois_annee
)
