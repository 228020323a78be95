"""Parsers and writers of landed data, panels, archives and the model store."""
