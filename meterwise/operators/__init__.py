"""DataFrame transformations that compose with ``DataFrame.transform``.

Operators that accept ``by`` tolerate skewed groups: none of them moves an entire group into a single task.
"""
