"""Slow, single-process reference implementations of jobs not expressible in SQL. They share no code with the library."""
