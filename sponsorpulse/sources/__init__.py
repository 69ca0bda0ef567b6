"""Reading and writing tables: landed inputs, the versioned store, JDBC extracts."""
