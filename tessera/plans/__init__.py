"""Jobs over a folder of Parquet tables: each takes ``(spark, root)``, reads
the raw tables it needs under their declared schemas and returns the result
DataFrame without running it."""
