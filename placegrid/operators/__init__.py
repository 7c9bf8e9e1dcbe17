"""DataFrame transformations: spatial joins, clustering, reports and models."""
