"""Column expressions shared by models and reports."""
