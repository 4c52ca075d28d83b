"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds ready
jobs over a folder of Parquet tables.
"""
