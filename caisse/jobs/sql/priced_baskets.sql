-- Orders priced at catalog prices, in-stock products only, total in cents.
WITH catalog AS (
    SELECT p_partkey AS produit_id, CAST(p_retailprice AS DECIMAL(10,2)) AS prix
    FROM part WHERE p_partkey % 101 > 0
), groups AS (
    SELECT l_orderkey AS basket_id, l_partkey AS produit_id,
           CAST(SUM(l_quantity) AS INTEGER) AS quantite
    FROM lineitem GROUP BY l_orderkey, l_partkey
), priced AS (
    SELECT g.basket_id, COUNT(*) AS n_lines, SUM(c.prix * g.quantite) AS total
    FROM groups g JOIN catalog c USING (produit_id)
    GROUP BY g.basket_id
)
SELECT p.basket_id, o.o_custkey AS client_id, CAST(p.n_lines AS BIGINT) AS n_lines,
       CAST(p.total * 100 AS BIGINT) AS total_cents
FROM priced p JOIN orders o ON o.o_orderkey = p.basket_id
