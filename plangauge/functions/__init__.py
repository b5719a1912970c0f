"""Column expressions shared by the indicators. All are built-in Spark functions, no UDFs."""
