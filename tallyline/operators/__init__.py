"""DataFrame -> DataFrame operators over line tables and parsed records."""
