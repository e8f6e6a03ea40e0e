"""Readers and writers for raw tables and files, price responses, exports and stored tables."""
