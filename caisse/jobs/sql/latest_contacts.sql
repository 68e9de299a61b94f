-- One current contact per customer: the latest batch wins.
SELECT client_id, email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, name, lot_id, ecrit_le FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id
                                 ORDER BY ecrit_le DESC, lot_id DESC, email NULLS LAST, name NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM contacts WHERE client_id IS NOT NULL)
) WHERE rn = 1
