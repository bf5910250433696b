"""Reports on polls, catalogues, consumption, buildings and the organization hierarchy."""
