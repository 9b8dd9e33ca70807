"""Table-level operators: ``DataFrame -> DataFrame`` steps of the bot-detection jobs."""
