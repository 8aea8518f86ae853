"""Composed jobs: routing, list generation, evaluation and reports."""
