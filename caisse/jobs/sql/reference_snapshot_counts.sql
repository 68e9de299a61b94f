-- Sizes of the generator's lookup snapshot.
SELECT 'clients' AS snapshot, COUNT(*) AS n_rows FROM client
UNION ALL SELECT 'magasins', COUNT(*) FROM magasin
UNION ALL SELECT 'produits', COUNT(*) FROM produit WHERE stock > 0
