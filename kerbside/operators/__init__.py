"""DataFrame operators: cleaning, status, snapshots, registry, monitoring, footfall, routing."""
