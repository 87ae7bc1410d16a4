SELECT id_materielinfo, type, modele, ges FROM purchase_scores
