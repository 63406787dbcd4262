"""Batch jobs that connect operators to output tables and are safe to rerun after an interruption."""
