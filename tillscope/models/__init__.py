"""Scoring, segmentation, recommendation and forecasting models. Aggregation and training always run on the cluster."""
