"""Complete batch jobs. Each takes ``(spark, tables_dir)``, reads the job tables from that
folder with their declared schemas and returns the result as a DataFrame."""
