-- uses: readings
SELECT occurrence_id, rsc, date_evenement, evenement_declencheur, impacte_energie FROM energy_flags
