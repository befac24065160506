-- Name pairs held by two or more users.
SELECT fname, lname, count(*) AS num_users, min(id) AS min_id
FROM users GROUP BY fname, lname HAVING count(*) >= 2
