"""Whole jobs: each reads the given tables from a folder and returns a DataFrame.

Jobs that replace layers write them under a fresh folder of the session's
shared work directory (see :mod:`wardlake.session`) unless a path is given.
"""
