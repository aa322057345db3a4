SELECT * FROM {{benchmark_ranges}} b
