"""Domain pipelines: one module per business area, each a set of DataFrame transforms."""
