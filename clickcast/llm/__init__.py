"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames;
``tables`` applies them to a folder of Parquet tables.
"""
