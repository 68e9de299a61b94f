-- Hourly sends, failures and timeouts per topic.
SELECT topic, date_trunc('hour', envoye_le) AS hour_start, COUNT(*) AS n_sent,
       COUNT(*) FILTER (WHERE statut = 'ok') AS n_ok, COUNT(*) FILTER (WHERE statut = 'erreur') AS n_error,
       COUNT(*) FILTER (WHERE statut = 'timeout') AS n_timeout,
       (COUNT(*) - COUNT(*) FILTER (WHERE statut = 'ok')) / COUNT(*) AS failure_rate
FROM (SELECT DISTINCT * FROM envois) GROUP BY 1, 2
