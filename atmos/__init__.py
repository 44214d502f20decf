"""atmos: Spark-native cleaning, reporting and alerting for air-quality sensor data.

The package is organised by role:

* ``atmos.schemas``    pollutant names and the declared schemas of every table.
* ``atmos.functions``  Column-level helpers (parsing, JSON codecs, season, ranges).
* ``atmos.operators``  generic DataFrame -> DataFrame building blocks.
* ``atmos.sources``    readers and writers (files, landing folder, topics, collections).
* ``atmos.plans``      the batch jobs: cleaning, reports and data-quality checks.
* ``atmos.streaming``  Structured Streaming jobs: alerts, windowed averages, ingest.

Every job is a function of DataFrames; I/O is kept in ``atmos.sources`` so the same
logic runs in batch, in a stream, and in tests.
"""

__version__ = "0.1.0"
