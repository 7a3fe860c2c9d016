"""Ready-to-run jobs of (session, folder) and the whole-day command batch."""
