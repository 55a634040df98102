"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames: secret
scanning, quality scoring, benchmark decontamination, source mixing, SimHash
near-duplicate classes, main text of web pages, language identification, exact
nearest-vector search, removal of repeated passages, chat formatting, alignment
of two tokenizers, URL filters and whitening of embeddings.
``queries`` applies them to stored tables.
"""
