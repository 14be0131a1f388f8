"""Table sources and sinks: feed tables, rule tables, landed documents, archives."""
