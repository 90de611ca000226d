"""Jobs: each function takes ``(spark, data_dir)``, reads the named tables of
that folder and returns its result as a DataFrame."""
