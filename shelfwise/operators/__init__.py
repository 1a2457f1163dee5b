"""DataFrame operators: cleaning, star schema, quality checks and analytics."""
