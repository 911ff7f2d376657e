"""Operators for preparing language-model training data on Spark.

Each module is one operator over DataFrames; :mod:`daybook.llm.jobs` applies them
to a folder of tables. Nothing else in the package depends on this folder.
"""
