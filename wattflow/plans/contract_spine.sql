-- uses: spine
SELECT rsc, pdl, date_evenement, source, type_fait, evenement_declencheur, type_evenement, etat_contractuel,
       puissance_souscrite_kva, formule_tarifaire_acheminement, niveau_ouverture_services, type_compteur, num_compteur
FROM spine
