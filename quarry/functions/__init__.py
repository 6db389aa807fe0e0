"""Column expressions built from Spark's own functions, so they stay inside whole-stage codegen."""
