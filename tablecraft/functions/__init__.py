"""Scalar functions.

All are native column expressions that run in the JVM, except for the Python UDFs in ``custom``
and the p-value functions in ``tails``.
"""
