"""End-to-end plans: build, search, copy, cells, and the runnable jobs."""
