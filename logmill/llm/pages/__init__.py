"""Main content extraction: ``lines`` parses a web page and ``extraction`` selects its article."""
