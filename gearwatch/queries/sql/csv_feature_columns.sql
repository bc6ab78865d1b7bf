WITH header AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM export_lines WHERE line_no = 1
), counts AS (
    SELECT file_id, header.column_no, column_name, count(number) AS number_count,
           count(line_no) FILTER (
               coalesce(text, '') IN ('', 'NaN', 'nan', 'NA', 'N/A', 'null', 'NULL', 'inf', '-inf')
           ) AS missing_count,
           count(line_no) - number_count - missing_count AS text_count,
           count(line_no) > 0 AND text_count = 0 AS is_numeric
    FROM header LEFT JOIN (SELECT * FROM export_cells WHERE NOT malformed) USING (file_id, column_no)
    GROUP BY file_id, header.column_no, column_name
), marked AS (
    SELECT *, is_numeric AND column_name NOT IN ('timestamp', 'is_anomaly') AS chosen FROM counts
)
SELECT * EXCLUDE (chosen),
       if(chosen, row_number() OVER (PARTITION BY file_id, chosen ORDER BY column_no), NULL)::INT
           AS feature_no
FROM marked
