"""Long-running stream jobs and caller-supplied stream transformations."""
