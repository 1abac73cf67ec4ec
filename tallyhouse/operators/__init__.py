"""Table-agnostic DataFrame transformations, parameterised by column name.

``by`` lists the grouping columns, and null keys form their own group. Operators use the column names ``n``,
``count`` and ``value`` and names with a leading underscore internally, so do not group by columns with these
names.
"""
