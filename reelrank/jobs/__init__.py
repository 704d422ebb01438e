"""Restartable jobs that read files or batches and maintain persisted tables."""
