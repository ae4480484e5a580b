"""Film rentals: catalog, revenue, customers, search, networks and models."""
