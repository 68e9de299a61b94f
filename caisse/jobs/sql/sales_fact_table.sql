-- Every clean purchase line with region, category and the contact version of its time.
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
), n AS (SELECT DISTINCT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm FROM contacts WHERE client_id IS NOT NULL),
m AS (
    SELECT *, row_number() OVER w AS rn, lag(email_norm) OVER w AS pe, lag(name) OVER w AS pn FROM n
    WINDOW w AS (PARTITION BY client_id ORDER BY ecrit_le, lot_id, email NULLS LAST, name NULLS LAST)
), s AS (
    SELECT * FROM m WHERE rn = 1 OR NOT (email_norm IS NOT DISTINCT FROM pe AND name IS NOT DISTINCT FROM pn)
), history AS (
    SELECT client_id, CAST(row_number()OVER v AS INTEGER) AS version, email_norm, name, ecrit_le AS valid_from,
       lead(ecrit_le) OVER v AS valid_to, lead(ecrit_le) OVER v IS NULL AS is_current
FROM s WINDOW v AS (PARTITION BY client_id ORDER BY ecrit_le, lot_id, email NULLS LAST, name NULLS LAST)
), located AS (
    SELECT purchases.*, history.version AS contact_version, region
    FROM purchases LEFT JOIN magasin USING (magasin_id)
         LEFT JOIN history ON history.client_id = purchases.client_id AND valid_from <= achat_le
                              AND (valid_to IS NULL OR achat_le < valid_to)
)
SELECT purchase_id, CAST(l.pos AS INTEGER) AS position, achat_le, client_id, contact_version, magasin_id,
       coalesce(region, '?') AS region, l.line.produit_id AS produit_id,
       coalesce(lower(trim(categorie)), '?') AS categorie, l.line.quantite AS quantite,
       CAST(l.line.prix_unitaire * l.line.quantite AS DECIMAL(18,2)) AS montant_ligne
FROM located, LATERAL (SELECT unnest(details) AS line, generate_subscripts(details, 1) AS pos) l
     LEFT JOIN produit ON produit.produit_id = l.line.produit_id
