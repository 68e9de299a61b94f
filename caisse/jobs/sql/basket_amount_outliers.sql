-- Purchases more than three standard deviations above their store's mean.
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
)
, stats AS (
    SELECT magasin_id, avg(CAST(amount AS DOUBLE)) AS store_mean, stddev_pop(CAST(amount AS DOUBLE)) AS store_sd
    FROM sold GROUP BY 1
)
SELECT s.purchase_id, s.magasin_id, s.achat_le, CAST(s.amount AS DECIMAL(18,2)) AS amount,
       t.store_mean, t.store_sd, (CAST(s.amount AS DOUBLE) - t.store_mean) / t.store_sd AS z
FROM sold s JOIN stats t USING (magasin_id)
WHERE t.store_sd > 0 AND CAST(s.amount AS DOUBLE) > t.store_mean + 3 * t.store_sd
