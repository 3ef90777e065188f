"""loglens: web-access log and plain-text analytics on Spark DataFrames.

The package turns raw delimited access-log lines into validated six-field
records, ranks destination hosts, computes word and character frequencies,
ingests log files from a directory tree as a restartable Structured Streaming
job, and compacts many small files into a few large ones.

Layout:

* ``functions``  column expressions (parsing, tokenising, formatting, paths)
* ``operators``  DataFrame -> DataFrame transforms (aggregates, rankings, ...)
* ``sources``    readers for tables, text files and directory inventories
* ``sinks``      writers for reports, rankings and streaming result tables
* ``plans``      end-to-end jobs and named queries over a folder of tables
* ``streaming``  Structured Streaming jobs over a landing directory tree
"""

__version__ = "0.1.0"
