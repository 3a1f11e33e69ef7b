-- The non-empty lines of all dropped files, split into fields. Line 1 is the header.
WITH files AS (SELECT *, string_split_regex(text, '\r?\n') AS lines FROM dropped_files WHERE kind <> 'id_list'),
raw AS (SELECT file_no, kind, dropped_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM files)
SELECT file_no, kind, dropped_at, row_number() OVER (PARTITION BY file_no ORDER BY n) AS line_no,
       string_split(line || ';;;;;;;;;;', ';') AS fields
FROM raw
WHERE line <> ''
