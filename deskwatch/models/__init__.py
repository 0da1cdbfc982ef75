"""Models trained on decoded historical records."""
