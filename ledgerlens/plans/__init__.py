"""Ready-made jobs over the banking tables, each taking (spark, root)."""
