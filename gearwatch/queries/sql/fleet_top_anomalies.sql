SELECT row_number() OVER (ORDER BY round(anomaly_score, 9) DESC, ts, turbine_id)::INT AS score_rank,
       turbine_id, ts, anomaly_score, threshold, is_anomaly
FROM density_train
QUALIFY score_rank <= 10
