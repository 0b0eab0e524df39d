"""Web crawl processing: web archive parsing and main text extraction."""
