"""Table storage locations, file listing, readers and writers."""
