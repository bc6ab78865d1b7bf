WITH timely AS (
    SELECT * FROM readings
    WHERE received_at BETWEEN ts - INTERVAL 60 SECONDS AND ts + INTERVAL 3600 SECONDS
      AND ts > TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY turbine_id, ts ORDER BY reading_id) = 1
), hourly AS (
    SELECT turbine_id, date_trunc('hour', ts) AS window_start, channel,
           count(*) AS sample_count, avg(value) AS mean_value
    FROM timely UNPIVOT (value FOR channel IN (
        gearbox_oil_temp, gearbox_bearing_temp, vibration_x, vibration_y, vibration_z, oil_pressure))
    WHERE isfinite(value)
    GROUP BY ALL
), closed AS (
    SELECT turbine_id, site_id, window_start, channel, sample_count, mean_value
    FROM hourly LEFT JOIN turbines USING (turbine_id)
    WHERE window_start + INTERVAL 1 HOUR + INTERVAL 3661 SECONDS <= (SELECT max(ts) FROM timely)
)
SELECT own.*, count(peer.mean_value) AS peer_count, avg(peer.mean_value) AS peer_mean,
       avg(own.mean_value - peer.mean_value) AS deviation
FROM closed own LEFT JOIN closed peer
  ON own.site_id = peer.site_id AND own.window_start = peer.window_start
 AND own.channel = peer.channel AND own.turbine_id != peer.turbine_id
GROUP BY ALL
