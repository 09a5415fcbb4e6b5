"""Batch jobs that read a data folder and run whole pipelines."""
