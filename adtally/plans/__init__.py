"""Runnable jobs that connect sources to operators and write the results."""
