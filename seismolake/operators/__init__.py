"""DataFrame -> DataFrame transforms over feed deliveries, answers and logs."""
