"""Data sources and sinks: inputs, persisted tables, result tables and temporary storage."""
