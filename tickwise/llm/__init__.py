"""Operators that prepare text for training language models.

Each module holds one operator with its general interface; ``queries`` holds
the functions of ``(spark, folder)`` that apply them to whole tables.
"""
