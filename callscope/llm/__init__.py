"""Preparing text corpora for language-model training.

Each module holds one operator, a function from DataFrame to DataFrame that
keeps its own general interface; ``queries`` applies them to a folder of
tables.  Nothing outside this subpackage imports it.
"""
