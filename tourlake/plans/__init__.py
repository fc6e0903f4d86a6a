"""Batch jobs that move deliveries through the stored bronze, silver and gold layers."""
