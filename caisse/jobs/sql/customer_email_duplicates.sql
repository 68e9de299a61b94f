-- E-mail addresses held by two or more customer rows.
SELECT email_norm, COUNT(*) AS n_customers, list_sort(list(client_id)) AS client_ids
FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, client_id FROM client)
WHERE email_norm IS NOT NULL GROUP BY email_norm HAVING COUNT(*) >= 2
