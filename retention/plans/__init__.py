"""Jobs over the source tables: each takes a session and the folder holding the tables."""
