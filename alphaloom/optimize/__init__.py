"""Mean-variance portfolio construction (Markowitz 1952).

Each problem reduces to a few Lagrange multipliers per date, computed from sums over securities.
No solver builds a security-by-security matrix or needs all of a date's rows in a single task.
"""
