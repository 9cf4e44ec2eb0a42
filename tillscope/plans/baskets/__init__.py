"""Market basket analysis and cross-sell targeting."""
