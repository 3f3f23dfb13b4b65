"""Operators that turn raw documents, pages and conversations into training data.

Each module holds one operator as functions over DataFrames, and the report
that applies it to a folder of tables. Nothing outside this package imports it.
"""
