"""Performance reports for carriers, depots and lanes."""
