"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general interface and, below it, the
job that applies the operator to its table in a tables folder.
"""
