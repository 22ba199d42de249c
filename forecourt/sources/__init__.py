"""Sources and sinks: databases, landed files, bulk-load documents and stored API responses."""
