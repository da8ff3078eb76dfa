"""Named queries over a folder of tables, durable jobs and their run settings."""
