"""DataFrame-to-DataFrame operators: cleaning, features, lookups, quality, injection."""
