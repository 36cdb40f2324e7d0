"""Model features, tree ensembles, MLlib training, and unsupervised anomaly detection."""
