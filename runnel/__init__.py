"""runnel: batch and streaming data movement and analytics on Spark DataFrames.

Subpackages:

- ``sources``   readers for landed tables, text, CSV, JSON, ORC, JDBC and streams
- ``sinks``     writers: append-only folders in several formats, key-tab text
- ``functions`` column expressions (tokenising, JSON typing, bytes, routing hashes, ids)
- ``operators`` DataFrame -> DataFrame transforms (word count, documents, wide cells, graphs)
- ``plans``     ready-made jobs that read named tables from a folder and return a result
- ``streaming`` Structured Streaming jobs over file-landed topics and log lines
"""

__version__ = "0.1.0"
