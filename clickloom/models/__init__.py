"""Prediction and segmentation models trained on event data."""
