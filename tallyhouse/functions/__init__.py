"""Column expressions that use only Spark built-ins and are safe in ANSI mode."""
