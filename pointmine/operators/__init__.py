"""DataFrame operators: outliers, k-center clustering, frequent and distinct items."""
