"""Handwritten test tables, brute-force reference implementations of the jobs, and result comparison helpers."""
