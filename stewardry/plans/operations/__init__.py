"""Multi-job orchestration and failure recovery."""
