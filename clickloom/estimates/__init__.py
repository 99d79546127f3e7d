"""Sketch-based estimates and samples that trade bounded error for lower compute cost."""
