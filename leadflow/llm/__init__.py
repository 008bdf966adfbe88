"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and the job that applies it
to the ``documents`` table of a data folder. Null texts count as empty unless a docstring says
otherwise; other columns pass through, and a result column replaces an input column of its name.
"""
