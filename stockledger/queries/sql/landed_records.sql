-- The landed records, with each field as trimmed text, as a whole number and as a date; null where it is none.
SELECT split_part(file_path, '.csv/', 1) AS table_name, file_path, line_no, texts,
       [try_cast(regexp_extract(text, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) FOR text IN texts] AS numbers,
       [try_cast(regexp_extract(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) FOR text IN texts] AS dates
FROM (
    SELECT *, [nullif(trim(regexp_replace(field, '^"(.*)"$', '\1', 's'), ' '), '')
               FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS texts
    FROM landing_lines
    WHERE line_no > 1 AND raw_line <> ''
)
