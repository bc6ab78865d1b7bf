"""Generic DataFrame transformations with no turbine-specific logic.

``keys`` always names the columns that identify a series or a model. No operator sends all rows of
one key to a single task, so arbitrary key skew is supported. Column names must be plain SQL
identifiers, and conditions and values are passed as SQL expressions.
"""
