SELECT site_id, end_ts::DATE AS alarm_date, count(*) AS window_count,
       sum(flagged)::BIGINT AS flagged_windows, avg(flagged) AS alarm_rate,
       count(DISTINCT turbine_id) FILTER (flagged = 1) AS alarmed_turbines, max(error) AS peak_error
FROM stream_window_scores JOIN turbines USING (turbine_id)
WHERE site_id IS NOT NULL
GROUP BY ALL
