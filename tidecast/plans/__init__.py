"""Jobs: whole queries over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""
