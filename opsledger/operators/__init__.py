"""Reusable DataFrame operators: deduplication, ranking, quality checks, spatial joins, folds."""
