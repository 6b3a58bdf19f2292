"""Named queries. Each is a function of a session and a folder of input tables.

A query never changes its input. One that changes state works on a trial store, which starts from
the input tables and lies in the session's shared scratch folder.
"""
