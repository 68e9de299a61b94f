-- Count and mean send rate at every 100th successful purchase send of each run.
SELECT instance_id, n, envoye_le AS at,
       CASE WHEN epoch_us(envoye_le) = epoch_us(demarre_le) THEN NULL
            ELSE n / ((epoch_us(envoye_le) - epoch_us(demarre_le)) / 1e6) END AS rate
FROM (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY envoye_le) AS n
      FROM (SELECT DISTINCT * FROM envois WHERE topic = 'transactions' AND statut = 'ok'))
WHERE n % 100 = 0
