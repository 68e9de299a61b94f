-- Row count of each dimension table.
SELECT 'magasin' AS table_name, COUNT(*) AS n_rows FROM magasin
UNION ALL SELECT 'produit', COUNT(*) FROM produit
UNION ALL SELECT 'client', COUNT(*) FROM client
UNION ALL SELECT 'capteur', COUNT(*) FROM capteur
UNION ALL SELECT 'camera', COUNT(*) FROM camera
