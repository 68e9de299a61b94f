-- Consecutive surrogate keys for contact rows in a fixed order.
SELECT row_number() OVER (ORDER BY lot_id NULLS FIRST, client_id NULLS FIRST, email NULLS FIRST,
                                   name NULLS FIRST, ecrit_le NULLS FIRST) AS contact_key,
       client_id, email, name, lot_id, ecrit_le
FROM contacts
