"""End-to-end jobs. Each ``*_job(spark, tables_dir)`` function reads the tables
of a folder, runs one job and returns its result as a DataFrame."""
