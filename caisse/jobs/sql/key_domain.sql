-- Customer and store keys, one row per dimension row.
SELECT 'client' AS dimension, client_id AS key FROM client
UNION ALL
SELECT 'magasin' AS dimension, magasin_id AS key FROM magasin
