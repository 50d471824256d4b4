"""Column expressions and calendar helpers; nothing here reads data or starts a job."""
