-- The twenty message keys carrying the most landed records, with their share.
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, cle) AS INTEGER) AS rank, cle, n_records,
       n_records / (SELECT COUNT(*) FROM achat) AS share
FROM (SELECT cle, COUNT(*) AS n_records FROM achat GROUP BY cle)
ORDER BY n_records DESC, cle LIMIT 20
