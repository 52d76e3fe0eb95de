"""citypulse: city-mobility analytics on Spark DataFrames.

Raw smart-card taps, taxi and private-car GPS fixes and cell-phone location
records are parsed into typed tables (bad lines set aside with a reason), tagged
with traffic zones and districts, cut into trips, and summarised into travel,
waiting, delay, walking-time and crowd-density reports.

Layout:
    functions/  column expressions (parsing, time slots, masking, point in polygon)
    sources/    ingest of raw feeds and reference documents
    operators/  reusable DataFrame operators (ordered sequences, spatial index,
                trips, metrics, station network, density)
    plans/      composed report jobs, each a function of (spark, data_dir)
    streaming/  Structured Streaming variants of the ingest and density jobs
    sinks       writers for result tables, JSON documents and text folders
"""

__version__ = "0.1.0"
