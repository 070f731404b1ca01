"""Paths on a grid and their crossings."""
