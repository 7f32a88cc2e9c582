"""Models trained on the logs. Aggregation, fitting and scoring use Spark, and results are reproducible."""
