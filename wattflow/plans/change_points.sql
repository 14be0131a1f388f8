-- uses: spine, history
SELECT rsc, pdl, date_evenement, evenement_declencheur, puissance_souscrite_kva, formule_tarifaire_acheminement,
       avant_puissance_souscrite, avant_fta, impacte_abonnement, resume_modification
FROM change_points
