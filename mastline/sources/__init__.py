"""Table readers, archive expansion, snapshots and relational connectors."""
