-- read csv_lenient_load as labeled_samples
SELECT * FROM reconstruction_preprocess
