-- uses: page_answers
SELECT page_no,
       CASE WHEN answer IS NULL THEN 'unreadable'
            WHEN json_extract(answer, '$.error')::VARCHAR = 'true' THEN 'error'
            WHEN json_array_length(answer, '$.cards') > 0 THEN 'ok' ELSE 'empty' END AS status,
       CASE WHEN status = 'ok' THEN json_array_length(answer, '$.cards') ELSE 0 END::INT AS card_count,
       CASE WHEN status = 'error' AND json_type(answer, '$.errorText') = 'VARCHAR'
            THEN json_extract_string(answer, '$.errorText') END AS error_text,
       coalesce(error_text ILIKE '%timeout%', false) AS retryable
FROM page_answers
