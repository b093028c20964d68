"""Ready-made jobs over a folder of raw tables; each is ``job(spark, tables_dir)``."""
