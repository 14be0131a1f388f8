SELECT num_facture, date_facture, pdl, rsc, id_ev, libelle_ev, prix_unitaire, quantite, montant_ht, date_debut, date_fin,
       substr(sha256(concat_ws('␟',
           coalesce(num_facture, '∅'), coalesce(pdl, '∅'), coalesce(id_ev, '∅'),
           coalesce(strftime(date_debut, '%Y-%m-%d'), '∅'), coalesce(strftime(date_fin, '%Y-%m-%d'), '∅'),
           coalesce(prix_unitaire::VARCHAR, '∅'), coalesce(quantite::VARCHAR, '∅'), coalesce(montant_ht::VARCHAR, '∅'))), 1, 16)
           AS reference
FROM network_invoice_lines
WHERE unite = 'UNITE'
