"""curbside: pickup-location popularity over trip feeds, on Spark.

The library cleans raw for-hire-vehicle (FHV) and green-taxi CSV rows,
publishes them as JSON trip messages, decodes trip topics, counts pickups per
tumbling arrival window and location, rolls those counts up into longer
windows and running totals, and ranks the busiest locations. Every step is a
plain ``DataFrame -> DataFrame`` function, so the same code serves batch
tables and Structured Streaming queries.

Sub-packages:

* ``functions``  column expressions: text parsing, JSON codecs, window bounds
* ``sources``    readers and writers: data tables, topics, CSV files, JDBC
* ``operators``  cleaning, decoding, counting, roll-ups, ranking, sketches
* ``plans``      whole jobs over a data folder, one function per query
* ``streaming``  continuous stages, end-of-input flushing, sinks and presets
"""

__version__ = "0.1.0"
