"""Column-level rules: each function takes and returns ``pyspark.sql.Column``."""
