-- read fitting_neighbors as scoring_neighbors
SELECT * FROM density_train
