"""Operators for preparing training text at scale: sharding, mixing, search, filtering, extraction and encoding."""
