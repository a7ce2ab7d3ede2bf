"""Pure DataFrame transformations.

Operators do not trigger Spark jobs, read the clock or write data. Unless documented otherwise,
duplicate rows are counted and strings are compared exactly. No operator requires all rows of one
match, user, endpoint or series to fit in a single task.
"""
