"""Table, delimited-file and feed-page sources and sinks."""
