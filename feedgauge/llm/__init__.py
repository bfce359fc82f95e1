"""Operators that turn web pages and raw documents into training data for language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column; a *pages* table has ``page_id``, ``url`` and
``html``. Extra columns may have any name. Reporting operators omit them, while operators that filter or transform
documents pass them through unchanged.

Every operator processes texts without truncation and returns no rows for an empty input. See each operator's
docstring for how it handles nulls, empty texts, ties and duplicate rows.

A *word* is a run of characters other than ASCII whitespace. The rest of the library doesn't import this package.
"""
