-- Lowest id per exact name pair.
SELECT fname, lname, min(id) AS id FROM users GROUP BY fname, lname
