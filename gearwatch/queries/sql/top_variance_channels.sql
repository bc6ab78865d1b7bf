SELECT turbine_id,
       row_number() OVER (PARTITION BY turbine_id ORDER BY round(var_samp(value), 9) DESC, channel)::INT
           AS variance_rank,
       channel, count(value) AS value_count, var_samp(value) AS sample_variance
FROM channel_values
WHERE ts IS NOT NULL
GROUP BY turbine_id, channel
HAVING count(value) > 1
QUALIFY variance_rank <= 4
