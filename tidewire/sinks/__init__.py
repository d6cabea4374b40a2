"""Writers: message topics, files, relational databases (append, staged merge, batch replace) and catalog tables."""
