-- Purchases per visitor for each store and hour.
WITH valid AS (
    SELECT * FROM achat
    WHERE client_id IS NOT NULL AND magasin_id IS NOT NULL AND montant_total IS NOT NULL
      AND mode_paiement IS NOT NULL AND date_achat IS NOT NULL
      AND regexp_full_match(date_achat, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      AND TRY_CAST(date_achat AS TIMESTAMP) IS NOT NULL
      AND details IS NOT NULL AND len(details) > 0
      AND NOT list_bool_or(list_transform(details, lambda x: x IS NULL OR x.produit_id IS NULL
                                          OR x.quantite IS NULL OR x.prix_unitaire IS NULL))
), purchases AS (
    SELECT md5(concat_ws('|',
               coalesce(replace(replace(cle, '\', '\\'), '|', '\|'), '\N'),
               coalesce(CAST(client_id AS VARCHAR), '\N'),
               coalesce(CAST(magasin_id AS VARCHAR), '\N'),
               coalesce(replace(replace(date_achat, '\', '\\'), '|', '\|'), '\N'),
               coalesce(CAST(montant_total AS VARCHAR), '\N'),
               coalesce(replace(replace(mode_paiement, '\', '\\'), '|', '\|'), '\N'),
               array_to_string(list_transform(details, lambda x: concat_ws(',', CAST(x.produit_id AS VARCHAR),
                   CAST(x.quantite AS VARCHAR), CAST(x.prix_unitaire AS VARCHAR))), ';'),
               CASE WHEN metadata IS NULL THEN '\N'
                    ELSE coalesce(replace(replace(metadata.source, '\', '\\'), '|', '\|'), '\N')
                         || ',' || coalesce(CAST(metadata.timestamp AS VARCHAR), '\N') END)) AS purchase_id,
           client_id, magasin_id, CAST(date_achat AS TIMESTAMP) AS achat_le, montant_total,
           mode_paiement, details, CAST(len(details) AS INTEGER) AS n_lignes,
           metadata.timestamp AS sent_epoch, min(recu_le) AS recu_le
    FROM valid
    GROUP BY cle, client_id, magasin_id, date_achat, montant_total, mode_paiement, details, metadata
), sold AS (
    SELECT p.*, coalesce(list_sum(list_transform(list_filter(details, lambda x: x.quantite > 0),
                   lambda x: CAST(x.prix_unitaire * x.quantite AS DECIMAL(18,2)))), 0) AS revenue,
           coalesce(list_sum(list_transform(list_filter(details, lambda x: x.quantite > 0),
                   lambda x: CAST(x.quantite AS BIGINT))), 0) AS units,
           coalesce(list_sum(list_transform(details,
                   lambda x: CAST(x.prix_unitaire * x.quantite AS DECIMAL(18,2)))), 0) AS amount
    FROM purchases p
), lines AS (
    SELECT purchase_id, client_id, magasin_id, achat_le, l.line.produit_id AS produit_id,
           l.line.quantite AS quantite, l.line.prix_unitaire AS prix_unitaire,
           CAST(l.line.prix_unitaire * l.line.quantite AS DECIMAL(18,2)) AS montant_ligne
    FROM purchases, LATERAL (SELECT unnest(details) AS line) l
),
rec AS (SELECT DISTINCT * FROM messages_capteurs),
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
), sales AS (SELECT magasin_id, date_trunc('hour', achat_le) AS hour_start, COUNT(*) AS n_purchases FROM purchases GROUP BY 1, 2)
SELECT coalesce(s.magasin_id, h.magasin_id) AS magasin_id, coalesce(s.hour_start, h.window_start) AS hour_start,
       coalesce(s.n_purchases, 0) AS n_purchases, CAST(coalesce(h.visitors, 0) AS BIGINT) AS visitors,
       CASE WHEN coalesce(h.visitors, 0) = 0 THEN NULL
            ELSE CAST(coalesce(s.n_purchases, 0) AS DOUBLE) / h.visitors END AS conversion
FROM sales s FULL JOIN hourly h ON s.magasin_id = h.magasin_id AND s.hour_start = h.window_start
