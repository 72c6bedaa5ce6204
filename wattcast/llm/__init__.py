"""Preparation of text corpora for language-model training, on Spark DataFrames."""
