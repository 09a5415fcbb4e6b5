"""Preparation of training text: quality, deduplication, decontamination, personal
data, web archives and pages, mixing and chat formatting."""
