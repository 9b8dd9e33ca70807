"""Runnable jobs over a folder of input tables, and the restartable whole run."""
