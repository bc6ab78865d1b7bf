-- Every non-empty line of every export, the header included, split into unquoted fields.
WITH files AS (
    SELECT file_id, turbine_id,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM logger_files
), numbered AS (
    SELECT file_id, turbine_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
)
SELECT file_id, turbine_id, line_no,
       regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)', 1) AS raw,
       regexp_full_match(raw[-1], '"([^"]|"")*') AS unclosed,
       [if(f LIKE '"%', replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), f)
        FOR f IN raw] AS fields
FROM numbered
WHERE line != ''
