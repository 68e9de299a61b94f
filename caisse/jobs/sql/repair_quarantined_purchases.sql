-- Rejected records that lack only a readable time or a total, repaired; damaged copies of known purchases left out.
WITH valid AS (
    SELECT * FROM achat
    WHERE client_id IS NOT NULL AND magasin_id IS NOT NULL AND montant_total IS NOT NULL
      AND mode_paiement IS NOT NULL AND date_achat IS NOT NULL
      AND regexp_full_match(date_achat, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      AND TRY_CAST(date_achat AS TIMESTAMP) IS NOT NULL
      AND details IS NOT NULL AND len(details) > 0
      AND NOT list_bool_or(list_transform(details, lambda x: x IS NULL OR x.produit_id IS NULL
                                          OR x.quantite IS NULL OR x.prix_unitaire IS NULL))
), damaged AS (
    SELECT *, NOT coalesce(regexp_full_match(date_achat, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                           AND TRY_CAST(date_achat AS TIMESTAMP) IS NOT NULL, false) AS time_repaired,
           montant_total IS NULL AS total_repaired
    FROM achat
    WHERE client_id IS NOT NULL AND magasin_id IS NOT NULL AND mode_paiement IS NOT NULL
      AND details IS NOT NULL AND len(details) > 0
      AND NOT list_bool_or(list_transform(details, lambda x: x IS NULL OR x.produit_id IS NULL
                                          OR x.quantite IS NULL OR x.prix_unitaire IS NULL))
), merged AS (
    SELECT cle, client_id, magasin_id, date_achat, montant_total, mode_paiement, details, metadata,
           time_repaired, total_repaired, min(recu_le) AS recu_le
    FROM damaged
    WHERE (time_repaired OR total_repaired) AND NOT (time_repaired AND metadata.timestamp IS NULL)
    GROUP BY ALL
)
SELECT client_id, magasin_id,
       CASE WHEN time_repaired THEN make_timestamp(CAST(CAST(metadata.timestamp AS DECIMAL(38,6)) * 1000000 AS BIGINT))
            ELSE CAST(date_achat AS TIMESTAMP) END AS achat_le,
       coalesce(montant_total, CAST(list_sum(list_transform(details,
           lambda x: CAST(x.prix_unitaire * x.quantite AS DECIMAL(18,2)))) AS DECIMAL(18,2))) AS montant_total,
       mode_paiement, details, recu_le, time_repaired, total_repaired
FROM merged m
WHERE NOT EXISTS (
    SELECT 1 FROM valid v
    WHERE v.cle = m.cle AND v.client_id = m.client_id AND v.magasin_id = m.magasin_id
      AND v.mode_paiement = m.mode_paiement AND v.details = m.details AND v.metadata IS NOT DISTINCT FROM m.metadata
      AND (m.time_repaired OR v.date_achat = m.date_achat) AND (m.total_repaired OR v.montant_total = m.montant_total))
