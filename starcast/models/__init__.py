"""Rating models. Any state that scales with the number of users or movies is stored in DataFrames."""
