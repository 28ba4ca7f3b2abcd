"""DataFrame-to-DataFrame operators: panels, links, metrics, costing, profiling, features."""
