"""Column expressions shared by the batch and stream jobs."""
