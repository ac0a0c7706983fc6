"""fuelgrid: Spark analytics for alternative-fuel and EV-charging station data.

The package turns station feeds (typed tables, headered CSV files, raw CSV
text lines and wide-column cell exports) into counts, report documents,
chart tables, map layers and running stream counts.  Every operator is a lazy
``DataFrame -> DataFrame`` transformation built from Spark's built-in
functions, so Catalyst can prune columns, push filters into the scan and
combine aggregates map-side before the shuffle.

Layout:

* ``fuelgrid.functions``  column expressions (code cleaning, parsing, maps)
* ``fuelgrid.sources``    readers: parquet tables, CSV files and lines, cells, reports
* ``fuelgrid.sinks``      writers: CSV, key/count text, JSON reports, point documents
* ``fuelgrid.operators``  relational operators: counts, reports, labels, shares, geo
* ``fuelgrid.plans``      end-to-end jobs and table-level queries
* ``fuelgrid.streaming``  Structured Streaming sources, running counts and sinks
"""

__version__ = "0.1.0"
