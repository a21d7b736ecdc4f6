"""Jobs that read, clean, chunk and index the files in knowledge folders for search."""
