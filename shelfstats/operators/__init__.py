"""DataFrame -> DataFrame operators: cleaning, periods, aggregates, ordering, profiling."""
