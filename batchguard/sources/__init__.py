"""sources of batchguard."""
