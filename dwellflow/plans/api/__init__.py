"""Jobs that process logged create, read, update and delete (CRUD) requests in bulk."""
