"""Text corpus preparation for language model training. See the README in this folder.

Nothing else in the library imports this package.
"""
