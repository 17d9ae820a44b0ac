"""Readers and writers: landed tables, ZIP archives, CSV text, directory listings, exports and sinks."""
