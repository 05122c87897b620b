"""Sources and sinks: stored tables, fetched pages, cell extraction and writers."""
