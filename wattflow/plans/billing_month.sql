-- uses: spine, history, subscriptions, readings, timeline
SELECT * FROM monthly_billing
WHERE strftime(timezone('Europe/Paris', debut), '%Y-%m') = (SELECT max(mois_annee) FROM monthly_billing)
