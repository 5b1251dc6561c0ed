"""Statistical models trained on the submissions."""
