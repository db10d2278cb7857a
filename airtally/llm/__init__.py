"""Text preparation for language model training: extraction, filtering, deduplication, mixing and token files.

The operators take DataFrames of documents with an integer `doc_id` and a `text` column. `queries` applies each
operator to the tables of a data directory. Nothing else in the library depends on this package.
"""
