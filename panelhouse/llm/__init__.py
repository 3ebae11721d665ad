"""Corpus preparation for language-model training, on Spark.

Each module is one operator over a table of documents (an id and a text): quality classification, compression
rules, near-duplicate and repeated-passage removal, benchmark decontamination, source mixing, token counting, token
files and archive fixity.  Operators take DataFrames and column names and return DataFrames; the functions that take
``(spark, data_dir)`` apply an operator with production settings to the tables in a folder.

Common rules: a null text counts as an empty one, extra input columns are ignored (or passed through unchanged where
documents are returned), and an empty table gives an empty result.
"""
