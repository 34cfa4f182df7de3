"""Column expressions that use only Spark built-ins and are safe under ANSI mode."""
