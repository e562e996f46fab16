"""Continuous loading: trip files arriving in a folder, loaded as they come."""

__all__ = []
