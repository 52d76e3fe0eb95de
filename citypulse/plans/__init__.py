"""Composed jobs: each function takes (spark, data_dir) and returns the report
DataFrame, reading the raw tables of data_dir itself.  Writing is left to
`citypulse.sinks` and the command line in `citypulse.cli`."""
