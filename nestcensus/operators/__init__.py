"""DataFrame transformations used to compose jobs.

Operators that accept ``by`` process each group of those columns independently, which lets a
single run handle all the datasets of a network.
"""
