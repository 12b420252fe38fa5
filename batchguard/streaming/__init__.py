"""streaming of batchguard."""
