"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes the full text, treats null
text as empty, and returns an empty result for empty input. Nothing else in the library imports this package.
"""
