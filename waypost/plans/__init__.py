"""Batch jobs. Each takes a SparkSession and an input location, runs an analysis and writes its output."""
