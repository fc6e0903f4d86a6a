"""Column expressions and header rules shared by all jobs."""
