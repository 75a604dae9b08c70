"""DataFrame -> DataFrame operators: conform, merge, aggregate, check and report."""
