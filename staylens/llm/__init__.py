"""Operations for preparing text corpora for training language models.

Each module holds one operation over a table of documents (or pages); the
functions take and return DataFrames.  ``corpus_queries`` applies every
operation to the standard tables.
"""
