"""Composite batch jobs: cleaning, star building, warehouse loads and daily runs."""
