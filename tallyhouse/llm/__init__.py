"""Text corpus preparation for language model training: deduplication, scoring, mixing, packing and search.

Character-level operators decode invalid UTF-8 bytes as U+FFFD.
Nothing else in the library depends on this package.
"""
