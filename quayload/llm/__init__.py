"""Preparing text corpora for training language models: duplicates, leaked
benchmark passages, toxicity, page text, token counts, token files and packing.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds the
ready-made jobs over a data folder.
"""
