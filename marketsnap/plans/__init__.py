"""The jobs: refined tables, history, statistics, quality reports, loading and refreshing."""
