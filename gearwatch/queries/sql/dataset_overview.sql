WITH kept AS (SELECT turbine_id, ts, count(value) AS known FROM channel_values GROUP BY ALL),
delivered AS (SELECT turbine_id, count(*) AS raw_rows FROM readings GROUP BY ALL)
SELECT turbine_id, raw_rows, count(*) AS kept_rows, count(ts) FILTER (known = 7) AS complete_rows,
       7 AS feature_count, min(ts) AS start_ts, max(ts) AS end_ts
FROM kept JOIN delivered USING (turbine_id)
GROUP BY turbine_id, raw_rows
