"""Modelling jobs: forecasting, regression, clustering and classification."""
