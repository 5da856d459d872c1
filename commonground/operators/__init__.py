"""DataFrame -> DataFrame operators. Key columns are parameters."""
