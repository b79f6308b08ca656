"""Current and historical enrollment reports for sites and trials."""
