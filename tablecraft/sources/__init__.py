"""Sources and sinks: numbered text lines, delimited files, web addresses, JDBC, text and CSV sinks."""
