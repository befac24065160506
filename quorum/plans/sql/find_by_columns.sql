-- Replies a user wrote on a question that user follows.
SELECT r.* FROM replies r
WHERE EXISTS (SELECT 1 FROM question_follows f
              WHERE f.user_id = r.user_id AND f.question_id = r.question_id)
