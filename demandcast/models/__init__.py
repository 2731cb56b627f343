"""Per-series trend models and pooled models trained across all series."""
