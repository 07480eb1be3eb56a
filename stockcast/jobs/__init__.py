"""Restart-safe batch entry points that read sources, run operators and publish results."""
