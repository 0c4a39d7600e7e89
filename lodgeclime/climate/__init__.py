"""Historical weather reports for hotels, cities and regions."""
