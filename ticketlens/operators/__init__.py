"""DataFrame -> DataFrame transformations, one module per stage of the workload."""
