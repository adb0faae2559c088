"""Models trained on warehouse data to repair or validate incoming feeds."""
