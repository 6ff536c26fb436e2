"""DataFrame operators of the warehouse load: extract, keys, dimensions, facts."""
