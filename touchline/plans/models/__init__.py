"""Team ratings, forecasts, missing-value imputation and playing-style clustering."""
