"""Jobs over the feeds. Each job function takes ``(spark, tables_dir)`` and returns a DataFrame."""
