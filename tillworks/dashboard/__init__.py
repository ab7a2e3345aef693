"""Dashboard serving layer: published views, precomputed tables and live filtered queries."""
