"""Plans that compose operators with storage: the warehouse, the load, refreshes and jobs."""
