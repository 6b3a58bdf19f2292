"""Iterative algorithms on the name tree and the transfer graph.

Each iteration reads the table that the previous one wrote to the shared directory. This truncates
lineage, so query plans stay small and losing an executor recomputes at most part of one iteration.
"""
