"""Table schemas and readers, versioned and keyed file stores, typed history, connectors."""
