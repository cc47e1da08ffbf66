"""Ratings, rankings and machine learning models, including training, persistence and inference."""
