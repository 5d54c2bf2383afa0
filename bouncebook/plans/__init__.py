"""The report's stages, each a lazy DataFrame transformation."""
