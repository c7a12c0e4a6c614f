"""Operators that turn crawled text into training data for language models.

They read tables with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Other columns are never read, so they cannot cause name collisions.
- Empty input produces empty output.
- IDs may be null or duplicated. Each operator documents how it handles such rows.

Nothing else in the library depends on this package.
"""

from reeltally.session import register_module_by_value

register_module_by_value(__name__)
