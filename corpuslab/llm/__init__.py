"""Operators for preparing language-model training data, and the jobs that run them.

Each module holds one operator that takes and returns DataFrames;
``jobs.py`` applies them to whole tables of a data folder.
"""
