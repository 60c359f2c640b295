"""End-to-end jobs.

``files_job``   tick files to bar files (the command-line job), bar files to wider
                bars, and tick files streamed into a keyed bar table.
``tick_lines``  jobs over stored tick-line tables (file, line number, line).
``quotes``      jobs over a typed quote table.
``events``      bars over a generic event table.
``bar_lines``   roll-ups of stored one-minute bar lines.
``sql_parts``   DuckDB SQL pieces that state the jobs' results, for tests.

Every job named ``<name>(spark, folder)`` reads its tables from ``folder``
(``<folder>/<table>.parquet``), pins the session zone to UTC and returns a
DataFrame; jobs that must write files write them under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
