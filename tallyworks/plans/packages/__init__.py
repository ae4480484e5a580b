"""Package metadata stored as schemaless JSON documents."""
