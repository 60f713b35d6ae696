"""Column expressions for parsing report text. They use only Spark built-ins and never raise."""
