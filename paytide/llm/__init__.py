"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (``doc_id``, ``text``) or web pages (``page_id``, ``url``,
``html``). They select their required columns before adding new ones, so extra input columns never
cause name collisions. Nothing else in the library depends on this package.
"""
