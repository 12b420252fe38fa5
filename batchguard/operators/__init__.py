"""operators of batchguard."""
