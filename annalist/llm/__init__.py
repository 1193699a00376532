"""Preparation of text corpora for language-model training.

Operators over tables of documents and web pages: archiving, quality and toxicity
filters, language identification, tokenizing, packing and three kinds of
deduplication.  Each operator takes and returns DataFrames and selects the columns
it needs, so extra columns never clash.  :mod:`annalist.llm.queries` applies them to
the tables of a source folder.
"""
