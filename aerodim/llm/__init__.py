"""Operators that prepare text for language-model training, as Spark jobs.

Each module holds one operator with a general interface, and a query function
``(spark, tables_dir)`` that applies it to the whole ``documents`` or ``pages``
table.  Nothing else in the library imports this subpackage.
"""
