"""Models trained on clickstream and catalog data, each evaluated on held-out data."""
