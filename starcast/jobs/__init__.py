"""Restartable batch jobs that write to an output folder."""
