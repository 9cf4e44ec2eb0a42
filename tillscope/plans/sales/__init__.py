"""Jobs and steps for sales time series."""
