"""DataFrame-to-DataFrame operators: enrichment, features, splits, profiles, models."""
