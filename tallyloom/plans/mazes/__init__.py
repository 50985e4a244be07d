"""Hexagonal grid mazes: edges, shortest paths and nearest-treasure search."""
