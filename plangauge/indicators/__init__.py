"""The twelve indicators and their variants, as lazy transformations of ``(tables, params)``.

Results are unordered; ``catalog`` defines the sort order of each export.
"""
