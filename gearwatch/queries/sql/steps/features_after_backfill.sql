-- read samples_before_and_after_backfill as samples
SELECT * EXCLUDE (feed, pos, frame_rows) FROM rolling_features WHERE feed = 'after'
