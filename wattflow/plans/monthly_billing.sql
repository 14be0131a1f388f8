-- uses: spine, history, subscriptions, readings, timeline
SELECT * FROM monthly_billing
