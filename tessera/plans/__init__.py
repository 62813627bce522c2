"""End-to-end jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that write files (tab-separated text, tuple text, CSV, Parquet) write
into a fresh folder under the session's shared work folder and return what
they wrote, read back from storage.
"""
