"""Learners of the bot classifier, all fitted as distributed Spark ML jobs."""
