"""DataFrame operators: preparation, quality, splitting, features, models and search."""
