"""Transform raw zone JSON lines into validated, typed and archived tables."""
