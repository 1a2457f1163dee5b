"""Layer assembly (raw -> silver -> gold), batch jobs and named queries."""
