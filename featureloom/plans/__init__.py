"""Declarative definitions of table schemas, feature specs and the listings preset."""
