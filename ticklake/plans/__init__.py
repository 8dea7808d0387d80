"""Jobs: table maintenance, stores, refreshes and the named reports.

Functions in the ``*_jobs`` modules take DataFrames and paths and write
tables. ``reports`` and ``runs`` wire them to a folder of source tables,
each as a function of (spark, folder) returning a DataFrame.
"""
