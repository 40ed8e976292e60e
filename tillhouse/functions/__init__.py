"""Column expressions using Spark built-ins. None raises on invalid input, even in ANSI mode."""
