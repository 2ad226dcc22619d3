"""Ratings, forecasts and ML models. All data processing runs in Spark; only model parameters are collected."""
