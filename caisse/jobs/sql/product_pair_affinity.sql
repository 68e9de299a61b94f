-- Pairs of products bought together by at least ten purchases: support, confidence, lift.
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
),
items AS (SELECT purchase_id, unnest(list_distinct(list_transform(details, lambda x: x.produit_id))) AS p FROM purchases),
total AS (SELECT COUNT(*) AS n FROM purchases),
single AS (SELECT p, COUNT(*) AS c FROM items GROUP BY p),
pairs AS (
    SELECT a.p AS produit_a, b.p AS produit_b, COUNT(*) AS n_ab
    FROM items a JOIN items b ON a.purchase_id = b.purchase_id AND a.p < b.p
    GROUP BY 1, 2 HAVING COUNT(*) >= 10
)
SELECT produit_a, produit_b, n_ab, n_ab / t.n AS support, n_ab / sa.c AS confidence_ab, n_ab / sb.c AS confidence_ba,
       n_ab * t.n / (sa.c * sb.c) AS lift
FROM pairs JOIN single sa ON sa.p = produit_a JOIN single sb ON sb.p = produit_b, total t
