"""Operators that prepare web pages and documents as training text for language models.

Every module holds one operator with its own general interface, and a job of
``(spark, folder)`` that applies it to a whole stored table.  Nothing else in the library
depends on this subpackage.
"""
