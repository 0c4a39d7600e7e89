"""Proximity queries that cannot be expressed as an equi-join on geohash cells."""
