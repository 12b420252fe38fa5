"""functions of batchguard."""
