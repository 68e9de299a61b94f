-- Every contact row as the Python dict text the contact topic carries.
SELECT 'client-topic' AS topic,
       '{''client_id'': ' || coalesce(CAST(client_id AS VARCHAR), 'None')
       || ', ''email'': ' || CASE WHEN email IS NULL THEN 'None' WHEN contains(email, '''') AND NOT contains(email, '"') THEN '"' || replace(replace(replace(replace(email, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r') || '"' ELSE '''' || replace(replace(replace(replace(replace(email, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '''', '\''') || '''' END
       || ', ''name'': ' || CASE WHEN name IS NULL THEN 'None' WHEN contains(name, '''') AND NOT contains(name, '"') THEN '"' || replace(replace(replace(replace(name, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r') || '"' ELSE '''' || replace(replace(replace(replace(replace(name, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '''', '\''') || '''' END || '}' AS value
FROM contacts
