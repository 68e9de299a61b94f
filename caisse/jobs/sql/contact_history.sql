-- Dated versions of each customer's normalized e-mail and name.
WITH n AS (SELECT DISTINCT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm FROM contacts WHERE client_id IS NOT NULL),
m AS (
    SELECT *, row_number() OVER w AS rn, lag(email_norm) OVER w AS pe, lag(name) OVER w AS pn FROM n
    WINDOW w AS (PARTITION BY client_id ORDER BY ecrit_le, lot_id, email NULLS LAST, name NULLS LAST)
), s AS (
    SELECT * FROM m WHERE rn = 1 OR NOT (email_norm IS NOT DISTINCT FROM pe AND name IS NOT DISTINCT FROM pn)
)
SELECT client_id, CAST(row_number() OVER v AS INTEGER) AS version, email_norm, name, ecrit_le AS valid_from,
       lead(ecrit_le) OVER v AS valid_to, lead(ecrit_le) OVER v IS NULL AS is_current
FROM s WINDOW v AS (PARTITION BY client_id ORDER BY ecrit_le, lot_id, email NULLS LAST, name NULLS LAST)
