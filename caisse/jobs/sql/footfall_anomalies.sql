-- Store hours far from the store's usual count for that hour of the week.
WITH rec AS (SELECT DISTINCT * FROM messages_capteurs),
parsed AS (
    SELECT *, CASE WHEN json_valid(valeur) AND json_type(valeur) = 'OBJECT' THEN CAST(valeur AS JSON) END AS j
    FROM rec
), checked AS (
    SELECT *, CASE
        WHEN topic NOT IN ('stock-events', 'frequentation-events') OR j IS NULL THEN 'malformed'
        WHEN topic = 'stock-events' AND (coalesce(json_type(j, '$.capteur_id'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.produit_id'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.magasin_id'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.niveau_stock'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.timestamp'), 'NULL') = 'NULL') THEN 'missing_field'
        WHEN topic = 'frequentation-events' AND (coalesce(json_type(j, '$.camera_id'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.nombre_clients'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.timestamp'), 'NULL') = 'NULL') THEN 'missing_field'
        WHEN topic = 'stock-events' AND (json_type(j, '$.capteur_id') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.produit_id') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.magasin_id') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.niveau_stock') NOT IN ('BIGINT', 'UBIGINT')) THEN 'bad_type'
        WHEN topic = 'frequentation-events' AND (json_type(j, '$.camera_id') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.nombre_clients') NOT IN ('BIGINT', 'UBIGINT')) THEN 'bad_type'
        WHEN json_type(j, '$.timestamp') <> 'VARCHAR'
             OR NOT regexp_full_match(j->>'$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
             OR TRY_CAST(regexp_replace(j->>'$.timestamp', 'Z$', '') AS TIMESTAMP) IS NULL THEN 'bad_time'
        WHEN topic = 'stock-events' AND CAST(j->>'$.niveau_stock' AS BIGINT) NOT BETWEEN 0 AND 100 THEN 'out_of_range'
        WHEN topic = 'frequentation-events' AND CAST(j->>'$.nombre_clients' AS BIGINT) NOT BETWEEN 0 AND 15 THEN 'out_of_range'
        WHEN coalesce(json_type(j, '$.type'), 'NULL') <> 'NULL'
             AND (json_type(j, '$.type') <> 'VARCHAR'
                  OR j->>'$.type' <> CASE topic WHEN 'stock-events' THEN 'stock_update' ELSE 'frequentation' END)
             THEN 'wrong_type_tag'
    END AS reason
    FROM parsed
), events AS (
    SELECT topic, kafka_partition, kafka_offset, horodatage,
           CASE topic WHEN 'stock-events' THEN 'stock_update' ELSE 'frequentation' END AS event_type,
           CASE WHEN topic = 'stock-events' THEN CAST(j->>'$.capteur_id' AS BIGINT) END AS capteur_id,
           CASE WHEN topic = 'stock-events' THEN CAST(j->>'$.produit_id' AS BIGINT) END AS produit_id,
           CASE WHEN topic = 'stock-events' THEN CAST(j->>'$.magasin_id' AS BIGINT) END AS magasin_id,
           CASE WHEN topic = 'stock-events' THEN CAST(j->>'$.niveau_stock' AS INTEGER) END AS niveau_stock,
           CASE WHEN topic = 'frequentation-events' THEN CAST(j->>'$.camera_id' AS BIGINT) END AS camera_id,
           CASE WHEN topic = 'frequentation-events' THEN CAST(j->>'$.nombre_clients' AS INTEGER) END AS nombre_clients,
           CAST(regexp_replace(j->>'$.timestamp', 'Z$', '') AS TIMESTAMP) AS event_at,
           TRY_CAST(j->'$.metadata.timestamp' AS DECIMAL(16,6)) AS sent_epoch
    FROM checked WHERE reason IS NULL
), hourly AS (
    SELECT c.magasin_id, date_trunc('hour', e.event_at) AS window_start,
           date_trunc('hour', e.event_at) + INTERVAL 1 HOUR AS window_end,
           CAST(SUM(e.nombre_clients) AS BIGINT) AS visitors, COUNT(*) AS n_events,
           COUNT(DISTINCT e.camera_id) AS n_cameras
    FROM events e JOIN camera c ON c.camera_id = e.camera_id AND c.magasin_id IS NOT NULL
    WHERE e.event_type = 'frequentation'
    GROUP BY 1, 2, 3
), slotted AS (SELECT magasin_id, window_start, visitors, isodow(window_start) AS dow, hour(window_start) AS hod FROM hourly),
stats AS (
    SELECT magasin_id, dow, hod, avg(CAST(visitors AS DOUBLE)) AS slot_mean, stddev_pop(CAST(visitors AS DOUBLE)) AS slot_sd
    FROM slotted GROUP BY 1, 2, 3
)
SELECT s.magasin_id, s.window_start, s.visitors, t.slot_mean, t.slot_sd, (s.visitors - t.slot_mean) / t.slot_sd AS z
FROM slotted s JOIN stats t USING (magasin_id, dow, hod)
WHERE t.slot_sd > 0 AND abs(s.visitors - t.slot_mean) > 3 * t.slot_sd
