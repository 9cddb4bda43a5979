"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``queries``
holds the registered jobs that apply them to whole tables.
"""
