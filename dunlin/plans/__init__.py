"""The jobs a user runs. Each takes ``(spark, table_dir)``: it reads the raw tables it needs from
``table_dir`` and returns its result as a DataFrame (for writing jobs, the table as read back)."""
