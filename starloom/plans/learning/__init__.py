"""Models that impute missing posting values. Predictions are kept alongside observed values and never overwrite them."""
