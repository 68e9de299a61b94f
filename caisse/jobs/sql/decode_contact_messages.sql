-- What the contact messages carry: the contact rows themselves.
SELECT client_id, email, name FROM contacts
