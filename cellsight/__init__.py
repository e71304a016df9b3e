"""cellsight: Spark jobs for mobile-network sightings.

A sighting says that a phone was seen in a cell (``cgi``) at a time
(``lastTime``, epoch milliseconds). The package parses raw probe logs,
keeps a Parquet record store partitioned by cell, extracts watched cells,
counts and reports visitors, follows phones through cells and keeps all of
this up to date from streams of raw files. Every function takes and returns
Spark DataFrames; paths, cells, phones and time zones are parameters.
"""

__version__ = "0.1.0"
