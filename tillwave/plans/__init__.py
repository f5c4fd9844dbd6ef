"""Jobs, one module per business area.

Each public job function takes ``(spark, tables_dir)`` - the folder holding
the topic tables as ``<name>.parquet`` - and an optional ``out_dir``.  It
writes its outputs (routes, quarantine, audit and keyed tables) below
``out_dir``, or below a fresh folder under the session's checkpoint folder,
and returns its primary output as read back.
The DataFrame-level functions they are built from take and return
DataFrames, so the same logic runs on any input, including streams where
noted.
"""
