"""I/O for tables, text files, reports, versioned directories and scratch storage."""
