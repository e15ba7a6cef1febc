"""Reusable DataFrame operators.

* ``relational`` -- filters, joins, aggregates, top-k and set operations the
  reports are composed of
* ``accesses``   -- access-log specific building blocks (dedup, pair counts)
* ``sketches``   -- bounded-memory approximate aggregates and sampling
* ``graph``      -- iterative friendship-graph algorithms
* ``overlaps``   -- common members of lists, counted block against block
"""
