-- uses: card_page_validation
WITH cards AS (
    SELECT page_no, unnest(elements) AS card, generate_subscripts(elements, 1) - 1 AS n
    FROM (SELECT page_no, json_extract(answer, '$.cards[*]') AS elements FROM page_answers)
    WHERE page_no IN (SELECT page_no FROM card_page_validation WHERE status = 'ok')
)
SELECT page_no, n::INT AS pos,
       CASE WHEN json_type(card, '$.nmID') IN ('BIGINT', 'UBIGINT')
              OR json_type(card, '$.nmID') = 'VARCHAR' AND regexp_full_match(json_extract_string(card, '$.nmID'), '\d+')
            THEN TRY_CAST(json_extract_string(card, '$.nmID') AS BIGINT) END AS listing_id,
       coalesce(json_array_length(card, '$.photos'), 0)::INT AS photo_count,
       CASE WHEN json_type(card, '$.createdAt') = 'VARCHAR' THEN json_extract_string(card, '$.createdAt') ELSE '' END
           AS created_at,
       CASE WHEN json_type(card, '$.updatedAt') = 'VARCHAR' THEN json_extract_string(card, '$.updatedAt') ELSE '' END
           AS updated_at,
       coalesce(CASE WHEN regexp_full_match(created_at, '\d{4}(-\d\d?){2}T([01]?\d|2[0-3])(:[0-5]?\d){2}(\.\d{1,6})?Z?')
                      AND created_at NOT LIKE '0000%'
                     THEN strftime(try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d'), '%d.%m.%Y') END,
                created_at) AS card_created
FROM cards
