"""Jobs that load, link and audit cities, departments and regions."""
