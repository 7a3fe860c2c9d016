"""Column expressions shared by the jobs: pricing, dates, text and JSON."""
