-- Entity query text per sample from its first sub-question's entities.
SELECT query_id, array_to_string(list_filter(sub_questions[1].entities, lambda x: x IS NOT NULL), ' ') AS query_text
FROM qa_sample WHERE len(sub_questions[1].entities) > 0
