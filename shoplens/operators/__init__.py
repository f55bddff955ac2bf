"""DataFrame-to-DataFrame operators: cleaning, profiles, marts, reports, quality checks."""
