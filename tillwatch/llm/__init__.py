"""Operators that turn a raw text corpus into training data for language models.

Document tables have `doc_id` and `text` columns; embedding tables have `vec_id` and
`embedding` columns. Nothing else in the library depends on this package.
"""
