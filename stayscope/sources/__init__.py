"""Reading inputs against declared schemas and publishing job outputs."""
