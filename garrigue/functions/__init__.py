"""Scalar functions.

Most take and return Spark SQL expression strings, for use in ``selectExpr``, ``where`` and
``F.expr``. Jobs apply them to dozens of columns at a time, and a SQL string needs only one JVM call
per column, whereas a ``Column`` tree needs several per node.
"""
