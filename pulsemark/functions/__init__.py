"""Column-expression helpers shared by the operators.

Everything here returns a pyspark Column built from built-in functions, so
it stays inside whole-stage code generation and never leaves the JVM.
"""
