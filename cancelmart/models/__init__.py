"""Cancellation prediction, imputation and segmentation models. All train and score on Spark."""
