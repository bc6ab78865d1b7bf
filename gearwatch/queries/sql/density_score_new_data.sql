-- read samples_with_labeled_feed as samples
SELECT turbine_id, ts, anomaly_score, threshold, s.is_anomaly AS flagged, r.is_anomaly
FROM flagged_scores s JOIN samples r USING (turbine_id, ts)
WHERE split = 'new' AND feed = 'labeled'
