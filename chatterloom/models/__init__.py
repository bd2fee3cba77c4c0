"""Models that are fitted on Spark, stored as small tables and applied row by row."""
