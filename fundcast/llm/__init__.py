"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame that works on whole tables of
documents; :mod:`fundcast.llm.jobs` applies them to the tables of a folder.
"""
