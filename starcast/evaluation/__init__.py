"""Model evaluation, tuning, comparison and diagnostics."""
