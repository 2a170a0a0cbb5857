"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents, embeddings or chat
turns: language identification, token counts, near and exact deduplication,
nearest-vector search, sampled segmentation, sequence packing, chat formatting,
secret scans, alignment of two tokenizers, language-model scores and loops. All take a DataFrame and column names and return
a DataFrame.
"""
