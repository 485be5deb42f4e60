"""Operators for preparing language-model training data.

Every module holds one operator as a DataFrame -> DataFrame function with its own parameters, and
the query that applies it to a folder of tables. Heavy per-text work runs in Arrow batches inside
Spark tasks; whatever relates rows to each other is a Spark join, aggregate or window.
"""
