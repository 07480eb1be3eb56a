"""Model fitting: tree ensembles and hyperparameter tuning, smoothing, clustering and factor models."""
