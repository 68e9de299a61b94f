-- Every customer row exactly once.
SELECT * FROM client
