"""Operators Spark lacks as one call, composed from DataFrame operations.

``keys`` issues dense surrogate ids in a given order without a single-partition window,
``endpoints`` unrolls trips into their distinct endpoint locations (the origin-or-destination
join as an equi-join), ``members`` finds new dimension members and their first writer, and
``validation`` lists the rules a delivered line breaks.
"""
