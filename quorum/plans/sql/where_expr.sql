-- Questions with a body over 1000 characters or an apostrophe in the title.
SELECT * FROM questions WHERE length(body) > 1000 OR title LIKE '%''%'
