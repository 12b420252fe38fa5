"""batchguard: data-quality checks, diagnosis routing and repairs for landed
order batches, as Spark DataFrame jobs that handle any number of batches at once."""

__version__ = "0.1.0"
