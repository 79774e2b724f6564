"""Jobs that read, validate and write stored tables."""
