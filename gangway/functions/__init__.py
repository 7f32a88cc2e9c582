"""Column expressions for the site's business rules, using only built-in Spark functions."""
