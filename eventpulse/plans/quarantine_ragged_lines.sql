-- Reference SQL (DuckDB) for quarantine_ragged_lines: feed lines whose field count is not 58, with the reason
WITH t AS (
    SELECT file_name, line_no, regexp_replace(CAST(line AS VARCHAR), '\\x0D$', '') AS txt FROM event_lines
), c AS (
    SELECT file_name, line_no, txt,
        CAST((length(txt) - length(replace(txt, '\x09', ''))) / 4 + 1 AS INTEGER) AS field_count
    FROM t
)
SELECT file_name, line_no, field_count,
    CASE WHEN txt = '' THEN 'empty' WHEN field_count < 52 THEN 'unusable'
         WHEN field_count < 58 THEN 'short' ELSE 'long' END AS reason
FROM c WHERE field_count <> 58
