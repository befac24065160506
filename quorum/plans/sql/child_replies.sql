-- Replies whose parent is an existing reply.
SELECT * FROM replies WHERE parent_id IN (SELECT id FROM replies)
