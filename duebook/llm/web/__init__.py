"""URL classification and main text extraction for crawled web pages."""
