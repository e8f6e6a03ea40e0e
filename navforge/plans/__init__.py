"""Batch jobs. Each takes input and output locations, writes its results and returns a summary.

All jobs are idempotent: rerunning after an interruption produces the same output as an uninterrupted run.
"""
