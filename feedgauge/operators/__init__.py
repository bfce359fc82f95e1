"""DataFrame transformations.

Operators never read the system clock; the run time is passed as ``as_of``. Most are lazy. Those
that reuse an aggregate or iterate materialize intermediate results in the session's shared directory.
"""
