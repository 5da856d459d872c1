"""Jobs: each function takes (spark, data_dir) and returns the result DataFrame.

``data_dir`` holds the archive tables as ``<name>.parquet``. Jobs that must
store their result write it under the session's checkpoint folder (see
:mod:`commonground.session`) and return the stored copy.
"""
