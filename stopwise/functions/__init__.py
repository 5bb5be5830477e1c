"""Scalar and aggregate expressions. Each takes and returns Spark SQL strings, so they compose and use codegen."""
