-- Products with stock > 0 and their price.
SELECT produit_id, prix FROM produit WHERE stock > 0
