-- A row per line after the header and field of the header; one without a column if there is none.
WITH headers AS (SELECT file_id, fields AS header FROM export_lines WHERE line_no = 1),
cells AS (
    SELECT *, unclosed OR len(fields) > coalesce(len(header), 0) AS malformed,
           unnest(coalesce(range(1, len(header) + 1), [NULL])) AS column_no
    FROM export_lines LEFT JOIN headers USING (file_id)
    WHERE line_no > 1
)
SELECT file_id, turbine_id, line_no, malformed, column_no,
       if(list_position(header, header[column_no]) = column_no, header[column_no], NULL) AS name,
       if(malformed, NULL, trim(fields[column_no], ' ')) AS text,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM cells
