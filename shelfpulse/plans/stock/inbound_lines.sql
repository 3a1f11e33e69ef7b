-- uses: sheet_lines
SELECT dropped_at AS snapshot_at, fields[2] AS region, fields[3] AS marketplace,
       upper(rtrim(fields[4], ' ')) AS item_id,
       CASE WHEN regexp_full_match(fields[6], '[0-9]{1,9}') THEN fields[6]::BIGINT ELSE 0 END AS units
FROM sheet_lines
WHERE kind = 'inbound' AND line_no > 1
