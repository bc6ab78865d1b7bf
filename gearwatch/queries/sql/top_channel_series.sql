WITH scored AS (SELECT * FROM density_train JOIN channel_values USING (turbine_id, ts)),
ranks AS (
    SELECT turbine_id, channel,
           row_number() OVER (PARTITION BY turbine_id ORDER BY round(var_samp(value), 9) DESC, channel)
               AS variance_rank
    FROM scored GROUP BY turbine_id, channel
)
SELECT turbine_id, ts, channel, variance_rank::INT AS variance_rank, value AS channel_value, split,
       is_anomaly
FROM scored JOIN ranks USING (turbine_id, channel)
WHERE variance_rank <= 4
