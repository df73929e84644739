"""Jobs: each reads the stored tables below a root folder and returns its result."""
