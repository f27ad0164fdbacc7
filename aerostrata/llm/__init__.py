"""Training-corpus operators: token counts, quality, privacy, language,
deduplication, packing and language-model scoring over a table of documents.

Each module holds one operator on DataFrames. ``queries`` applies them to the
``documents`` table of a data folder.
"""
