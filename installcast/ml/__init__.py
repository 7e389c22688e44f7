"""Click features, the logistic regression model and their MLlib pipeline stages."""
