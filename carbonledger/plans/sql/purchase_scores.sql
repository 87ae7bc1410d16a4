SELECT id_materielinfo, id_personnel, paris_date, type, modele, impact_kg, rule, ges FROM purchase_scores
