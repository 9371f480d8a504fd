"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

The operators read documents from the `doc_id` and `text` columns. Every row is a document, even if
its id is null or duplicated, and null text is treated as an empty string. Other columns are ignored
or passed through unchanged, regardless of their names.
"""
