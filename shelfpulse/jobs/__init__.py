"""Restartable batch jobs that read sources, apply operators and write outputs."""
