SELECT turbine_id, channel, count(*) - count(value) AS missing_count,
       missing_count / count(*) AS missing_rate,
       row_number() OVER (PARTITION BY turbine_id ORDER BY count(value), channel)::INT AS missing_rank
FROM channel_values
GROUP BY turbine_id, channel
