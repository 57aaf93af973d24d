"""Models trained on the catalog: genres, ratings and related terms."""
