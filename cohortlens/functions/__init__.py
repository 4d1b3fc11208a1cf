"""Column expressions shared by the jobs (missing values, numbers, text, dates)."""
