"""emberlake: satellite fire detections on Spark.

Reads VIIRS and MODIS active-fire feeds (landed CSV files or line tables), parses,
normalizes and deduplicates them into a date-partitioned detection table, and answers
the questions a fire-monitoring service asks of it: listing and paging, counting,
map layers and GeoJSON, alert and user maintenance, data-quality audits, spatial
pairing with users, crews and risk zones, fire-weather indices and streaming ingest.

Every job is a plain DataFrame transformation; readers and writers are thin, and the
clock is always a parameter (``as_of``).
"""

__version__ = "0.1.0"
