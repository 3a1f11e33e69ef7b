-- The card pages, with their JSON if it is a valid object.
SELECT page_no, fetched_at, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS answer
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM card_pages)
