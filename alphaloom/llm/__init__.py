"""Text corpus preparation for language-model training: filtering, deduplication and tokenisation.

Unless documented otherwise, an operator preserves all input rows and columns and adds its results
as new columns. These overwrite input columns of the same name; no other column names are reserved.
Null text is treated as empty, and an empty input produces an empty result.
"""
