"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Operators that accept ``by`` compute results for all groups of those columns in one job. Null keys
form their own group, and no group needs to fit in a single task.
"""
