"""Reusable DataFrame transformations from which the jobs are composed.

A *series DataFrame* has key columns, a ``step`` (see ``functions.clock``) that is unique within each key, and value
columns. No operator processes a whole series in one task: they partition it into time blocks and exchange only the
data needed across block boundaries.
"""
