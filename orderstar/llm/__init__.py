"""Training-data operations over text, page and vector tables.

Each module is one operation with its own interface; ``jobs`` applies them to a folder of
tables.  Nothing else in the library depends on this subpackage.
"""
