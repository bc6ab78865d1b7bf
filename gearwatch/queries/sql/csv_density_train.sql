-- read strict_export_samples as samples
SELECT * FROM density_train
