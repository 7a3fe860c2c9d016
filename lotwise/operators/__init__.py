"""Read-only jobs: reports, views, search, billing, shifts, audit, quality, analytics, documents."""
