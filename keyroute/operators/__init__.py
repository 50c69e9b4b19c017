"""DataFrame-to-DataFrame operators: changelog folds, as-of joins, routing."""
