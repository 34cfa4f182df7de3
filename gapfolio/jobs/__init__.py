"""Batch jobs that read inputs, write outputs to a directory and report row counts.

Jobs are safe to rerun after an interruption and reach the same state as an uninterrupted run.
"""
