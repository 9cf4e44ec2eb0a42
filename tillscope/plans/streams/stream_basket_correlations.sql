SELECT * FROM basket_correlations
