"""Sources and sinks: stored tables, feed documents, page fetches, the landing table."""
