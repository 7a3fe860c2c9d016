"""Reading the tables and the command and request logs, and writing exports."""
