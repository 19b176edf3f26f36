"""Text preparation for language-model training: filtering, deduplication, scoring, search and tokenization.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They all follow these rules:

* Null text is treated as empty. Invalid UTF-8 bytes are treated as U+FFFD wherever text is decoded.
* ``doc_id`` may be null or duplicated. When the smallest id takes precedence, nulls sort last.
* Other columns may have any name. Filters preserve them, and reports omit them.
* Empty input produces an empty result.
* Text is never truncated. A task needs about 60 bytes of memory per character of its longest text.

Nothing else in the library imports this package.
"""
