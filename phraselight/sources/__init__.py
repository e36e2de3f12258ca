"""Readers for document tables, databases, folders of text files and the crawl feed."""
