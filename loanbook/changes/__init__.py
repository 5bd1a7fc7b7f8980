"""Validated bulk changes to clients and loans. ``jobs`` applies and publishes them."""
