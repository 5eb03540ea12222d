"""Operators for preparing text corpora: fingerprints, duplicate removal,
tokenization, filters and classifiers over tables of documents.

``tillscope.llm.jobs`` holds the jobs over whole tables; the other modules hold
the operators, which take and return DataFrames.
"""
