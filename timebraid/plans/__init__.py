"""Batch jobs and reports. Any public function that takes ``(spark, data_dir)`` can be run by name."""
