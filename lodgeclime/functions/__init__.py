"""Column expressions: geohashes, distances, dates, text, MinHash and geocoder replies."""
