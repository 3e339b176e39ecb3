"""Operators that turn raw documents, pages and conversations into training data.

Nothing else in the library depends on this package. Its operators follow two conventions: unused
columns pass through unchanged regardless of their names, and an output column overwrites an input
column of the same name.
"""
