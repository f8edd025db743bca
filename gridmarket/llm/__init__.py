"""Text corpus preparation for language model training: filtering, deduplication, privacy, search and packing.

This subpackage is self-contained: it uses the library's general helpers, and no other part of the library imports it.
"""
