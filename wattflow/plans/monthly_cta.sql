-- uses: spine, history, subscriptions, readings, timeline, taxes
SELECT rsc, pdl, mois_annee, trimestre, order_name, turpe_fixe_eur, taux_cta_pct, cta_eur FROM monthly_cta
