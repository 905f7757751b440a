"""Column expressions: parsing, rounding, distances, labels, flags and scores.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""
