"""Column expressions and SQL fragments; nothing here triggers a Spark job."""
