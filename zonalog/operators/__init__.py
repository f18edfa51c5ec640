"""DataFrame-to-DataFrame transformations.

Operators are independent of where their input is stored. Row-wise operators (decoding, validation, encoding) and
simple aggregations accept both streaming and batch DataFrames.
"""
