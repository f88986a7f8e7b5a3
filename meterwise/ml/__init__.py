"""Fitted transformers, regressors and model evaluation. Every fitted object can be saved as a Spark ML stage."""
