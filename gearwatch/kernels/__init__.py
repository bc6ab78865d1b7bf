"""NumPy and Arrow helpers that run inside a task, on one block of bounded size."""
