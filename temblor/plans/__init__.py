"""Jobs: each reads the service's tables from a folder, runs one query or one chain of steps and
returns its result as a DataFrame. Signatures are ``(spark, base_dir, **parameters)``."""
