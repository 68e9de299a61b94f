-- Landed purchase records as the purchase topic carries them, decoded.
SELECT coalesce(CAST(client_id AS VARCHAR), 'None') AS cle, client_id, magasin_id, date_achat, montant_total,
       mode_paiement, details, metadata
FROM achat
