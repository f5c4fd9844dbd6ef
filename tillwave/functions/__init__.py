"""Column expressions shared by the jobs.  All are Spark built-ins underneath."""
