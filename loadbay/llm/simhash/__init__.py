"""Near-duplicate document detection using SimHash fingerprints bucketed by a covering code."""
