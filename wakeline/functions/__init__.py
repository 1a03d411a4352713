"""Column expressions shared by operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""
