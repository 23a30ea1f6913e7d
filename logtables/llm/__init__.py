"""Operators that prepare text corpora for language-model training.

Each operator takes a DataFrame, reads only the columns it is told to, and returns the row id
with its own result columns. Other columns are ignored, so their names cannot clash. The modules
under this package are used by ``logtables.llm.jobs`` and by ``corpus_pipeline``.
"""
