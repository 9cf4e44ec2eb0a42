"""Model-based scoring, segmentation, recommendations and forecasting."""
