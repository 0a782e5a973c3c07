"""I/O: the table store and the text, JSON and CSV readers and writers."""
