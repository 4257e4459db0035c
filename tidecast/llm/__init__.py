"""Operators that prepare web text for language-model training.

Every operator takes and returns DataFrames; ready-made queries over a folder
of tables are in :mod:`tidecast.llm.queries`.
"""
