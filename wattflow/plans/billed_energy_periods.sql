SELECT pdl, debut, fin, occurrence_id, code_grille, code_calendrier, code_nature, energie_base_kwh, energie_hp_kwh,
       energie_hc_kwh, energie_hph_kwh, energie_hch_kwh, energie_hpb_kwh, energie_hcb_kwh
FROM billed_energy
QUALIFY row_number() OVER (
    PARTITION BY pdl, debut, fin
    ORDER BY CASE WHEN code_grille = 'D' AND code_calendrier = 'DI000003' THEN 0
                  WHEN code_grille = 'D' AND code_calendrier = 'DI000001' THEN 1
                  WHEN code_grille = 'D' THEN 2 ELSE 3 END,
             modification_date DESC, date_creation DESC, occurrence_id DESC) = 1
