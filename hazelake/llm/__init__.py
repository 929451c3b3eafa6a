"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame and keeps its own column names as
parameters; the functions in `hazelake.llm.queries` apply them to the tables
of a data folder.
"""
