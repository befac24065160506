-- Every reply with its parent, one level up.
SELECT c.id AS reply_id, c.parent_id, p.parent_id AS grandparent_id,
       p.question_id AS parent_question_id, p.user_id AS parent_user_id, p.body AS parent_body
FROM replies c LEFT JOIN replies p ON p.id = c.parent_id
