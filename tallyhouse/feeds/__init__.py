"""Fetch, parse and flatten the product, user and cart JSON feeds."""
