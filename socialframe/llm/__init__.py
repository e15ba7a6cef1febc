"""Operators for preparing language-model training text on Spark.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and metadata columns); ``jobs`` applies them to a folder of tables.
"""
