"""Reusable DataFrame operators: spatial index, ordered sequences, trips,
travel-time metrics, station network filters and crowd density."""
