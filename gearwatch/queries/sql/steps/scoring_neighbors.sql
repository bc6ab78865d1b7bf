SELECT * FROM ranked_neighbors WHERE for_scoring
