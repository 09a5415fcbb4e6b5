"""Cleaning, audits, customer model, reports and analytics operators."""
