"""DataFrame-to-DataFrame transformations.

Operators that depend on row order within a group take ``(rows, layout)``; see
:mod:`hourcast.operators.layout`.
"""
