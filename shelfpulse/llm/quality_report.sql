WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           string_split(body, chr(10)) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM texts
), repeated_words AS (
    SELECT doc_id, len(list_distinct(flatten(list([first, first + 1, first + 2])))) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    GROUP BY doc_id
), repeated_lines AS (
    SELECT doc_id, count(*) AS n, sum(length(line)) AS chars
    FROM (
        FROM (SELECT doc_id, unnest(lines) AS line FROM texts)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
        QUALIFY row_number() OVER (PARTITION BY doc_id, line) > 1
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(repeated_lines.n, 0) AS n_dup_lines,
       coalesce(repeated_words.n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND coalesce(chars, 0) <= 0.3 * length(body) AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND n_symbols <= 0.1 * n_words AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.4 * word_chars
           AND len([word FOR word IN words IF regexp_matches(word, '\pL')]) >= 0.8 * n_words AS kept
FROM texts LEFT JOIN repeated_words USING (doc_id) LEFT JOIN repeated_lines USING (doc_id)
