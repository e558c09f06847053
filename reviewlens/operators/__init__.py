"""DataFrame -> DataFrame building blocks. Column names are parameters where it matters."""
