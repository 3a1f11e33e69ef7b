-- uses: sheet_lines
WITH raw AS (
    SELECT line_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_no
    FROM sheet_lines
    WHERE file_no = (SELECT max(file_no) FROM dropped_files WHERE kind = 'managers')
), cells AS (
    SELECT *, regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
           lower(nfc_normalize(stripped)) AS normalized
    FROM raw
), headers AS (
    SELECT column_no,
           list_position(['розничная группа', 'группа', 'retail group'], normalized) AS key_rank,
           list_position(['ответственный', 'фио', 'менеджер', 'manager'], normalized) AS value_rank
    FROM cells
    WHERE line_no = 1
)
SELECT k.normalized AS group_key, arg_max(v.stripped, line_no) AS manager
FROM cells k JOIN cells v USING (line_no)
WHERE line_no > 1 AND k.normalized <> '' AND v.cell <> ''
  AND k.column_no = (SELECT column_no FROM headers WHERE key_rank > 0 ORDER BY key_rank, column_no DESC LIMIT 1)
  AND v.column_no = (SELECT column_no FROM headers WHERE value_rank > 0 ORDER BY value_rank, column_no DESC LIMIT 1)
GROUP BY k.normalized
