"""Statistical models fitted to the sample history."""
