"""Text corpus preparation for language-model training.

The operators take a DataFrame of documents with the columns `doc_id` (integer) and `text`.
Nothing else in the library depends on this subpackage.
"""
