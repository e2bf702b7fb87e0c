"""Complete jobs of the form ``job(spark, data_dir) -> DataFrame``."""
