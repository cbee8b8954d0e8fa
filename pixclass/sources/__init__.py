"""Readers of the input tables and of landed CSV lines."""
