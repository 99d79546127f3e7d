"""Dashboard reports published by the daily refresh."""
