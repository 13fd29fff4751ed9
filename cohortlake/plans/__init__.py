"""Plans: model training and scoring, and the end-to-end study jobs."""
