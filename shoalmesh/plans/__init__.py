"""Distributed execution utilities: lineage, data layout, ordering and join strategies."""
