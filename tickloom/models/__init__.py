"""Models fitted on the trade history."""

# Effectively disables the iteration limit, so the convergence tolerance decides when a fit stops.
UNBOUNDED_MAX_ITER = 2**31 - 1
