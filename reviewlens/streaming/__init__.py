"""Structured Streaming jobs: continuous ingestion of raw review lines and running aggregates.

All jobs keep their progress in a checkpoint folder, so a stopped job resumes where it left off
without losing or repeating input.
"""
