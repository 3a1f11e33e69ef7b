-- Bytes are handled as pairs of hexadecimal digits, and numbered from 1.
WITH bytes AS (
    SELECT doc_id, generate_subscripts(pairs, 1) AS place, unnest(pairs) AS byte,
           unnest([data[i:i + 99] FOR i IN range(1, len(pairs) - 98)]) AS passage
    FROM (SELECT doc_id, encode(text) AS data, regexp_extract_all(hex(data), '..') AS pairs FROM documents)
), repeats AS (
    SELECT doc_id, place, byte,
           passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM bytes
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (in_order ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS removed,
           bool_or(is_repeat) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM repeats
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
