"""Address geocoding and audits of the geocoding service."""
