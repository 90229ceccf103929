"""Readers of the landed inputs and the page decoder."""
