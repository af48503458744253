"""Skew-tolerant DataFrame operators that Spark lacks. No key's rows have to fit in one task."""
