"""Regression, classification, principal component analysis and clustering.

Spark aggregates the rows into sums whose size depends only on the number of features. Models are
fitted from those sums and applied to rows as column expressions.
"""
