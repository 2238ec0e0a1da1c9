"""Whole queries over a folder of tables: each function takes ``(spark, tables_dir)``,
reads the tables it needs and returns a DataFrame. Reference SQL (DuckDB dialect, over
views named like the tables) sits beside the queries it describes."""
