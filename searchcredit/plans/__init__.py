"""Composed jobs: the attribution and its variants, reports and diagnostics."""
