"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so the result works with `selectExpr`,
`F.expr`, `spark.sql` and `SQLTransformer`, and is evaluated in the JVM.
"""
