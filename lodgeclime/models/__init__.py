"""Models trained on the weather readings and the geocoder log."""
