"""Jobs: one function per named query, each taking ``(spark, tables_dir)``."""
