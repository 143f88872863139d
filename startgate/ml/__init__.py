"""Podium and points models on Spark ML: feature encoding, training, tuning, persistence and scoring."""
