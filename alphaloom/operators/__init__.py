"""DataFrame transformations for signal research.

Operators expect input as produced by the readers in `alphaloom.sources`: one row per key, with NaN
and infinite values replaced by null. The `by` argument names the grouping columns that identify
each signal or portfolio, so one job can evaluate any number of them.
"""
