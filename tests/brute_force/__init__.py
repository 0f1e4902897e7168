"""Slow, row-by-row reference implementations of the Spark jobs.

These modules do not import rosterloom. They parse files, HTML and URLs with the standard library,
so they provide an independent check on the Spark jobs' results.
"""
