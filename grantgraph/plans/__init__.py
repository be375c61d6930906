"""Whole jobs over a folder of Parquet tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame; jobs that write output put it in
a fresh folder under the session's checkpoint folder and return what they wrote, read back.
"""
