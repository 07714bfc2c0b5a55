"""Prediction and clustering models trained on the activity history."""
