"""Multi-step jobs that chain operators and write versioned outputs."""
