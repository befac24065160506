-- Every reply with its author's name.
SELECT r.id AS reply_id, r.user_id, u.fname, u.lname
FROM replies r LEFT JOIN users u ON u.id = r.user_id
