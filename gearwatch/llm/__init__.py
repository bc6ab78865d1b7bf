"""Text corpus preprocessing for language-model training.

Nothing else in the library depends on this package. See ``README.md`` in this directory for the
list of operators.
"""
