"""Whole jobs.  Each job takes a session and a table folder and returns a DataFrame."""
