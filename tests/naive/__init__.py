"""Brute-force reference implementations of the jobs, in plain Python on lists of dicts, independent of the library."""
