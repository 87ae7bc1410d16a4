"""Operators that clean, filter, score and tokenise text corpora for training language models.

Every operator takes DataFrames and returns DataFrames or Columns.  Nothing else in the
library imports this package.
"""
