"""Table readers, text scans and report writers."""
