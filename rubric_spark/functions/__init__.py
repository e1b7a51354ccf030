"""Column expressions: functions that take columns and return a column for use in any ``select``."""
