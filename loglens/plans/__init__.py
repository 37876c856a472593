"""Batch jobs that compose sources and operators and write their results to an output path."""
