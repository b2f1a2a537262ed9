"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenisation and sharding.

Document tables have ``doc_id`` and ``text``; page tables have ``page_id``, ``url`` and ``html``. IDs may be null or
duplicated. Operators read only these columns, so extra columns cannot collide with internal ones, and filters
pass extra columns through unchanged. Nothing else in the library depends on this package.
"""
