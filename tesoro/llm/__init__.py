"""Operators that prepare text corpora for language-model training.

Every operator is a function on DataFrames with its own parameters; the jobs in
``tesoro.llm.jobs`` apply them to the stored tables ``documents`` and ``pages``.
"""
