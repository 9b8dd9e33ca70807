"""botsift: bot detection for social-media accounts as Spark jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (table steps),
``sources`` (readers and writers), ``models`` (learners), ``plans`` (runnable
jobs and the restartable whole run) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
