"""Text preprocessing for language model training: filtering, deduplication, privacy and packing.

The operators read a table of documents with an integer ``doc_id`` and a string ``text``. Null
text is treated as empty, ids may be null or duplicated, and other columns may have any name. Text
is never truncated, and an empty input produces an empty result with the usual schema.
"""
