"""Column-expression building blocks shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in
expressions, so it runs inside the JVM and inside whole-stage codegen.
"""
