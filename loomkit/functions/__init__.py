"""Column-level functions built from Spark SQL expressions.

Everything here returns a ``Column`` and runs inside whole-stage code
generation; no Python runs per row."""
