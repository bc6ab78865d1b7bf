SELECT * EXCLUDE (feed, frame_rows) FROM rolling_features
