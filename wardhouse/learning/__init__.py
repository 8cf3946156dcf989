"""Prediction, segmentation and forecast models, trained on the cluster and stored with metrics."""
