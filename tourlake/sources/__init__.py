"""Readers and writers for landed CSV files, the delivery archive and lake tables."""
